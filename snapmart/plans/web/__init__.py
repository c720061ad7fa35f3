"""Web request log pipelines: activity date lists, bitmasks, reduced host facts and reports."""
