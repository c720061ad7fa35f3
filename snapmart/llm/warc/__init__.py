"""Read and write ZIP archives of WARC members, stored without ZIP compression, and CDXJ indexes.

This is the WACZ layout. Tasks open archives through Arrow filesystems, so they can be on a shared
disk, HDFS or an object store.
"""
