from snapmart.operators.ranking import leaders, with_rank
from tests.support import assert_rows

SCHEMA = "league string, name string, score int"
SCORES = [
    ("x", "a", 9),
    ("x", "b", 9),
    ("x", "c", 5),
    ("x", "d", 5),
    ("x", "e", 1),
    ("y", "f", 2),
]


def test_leaders_include_all_ties(frame):
    assert_rows(
        leaders(frame(SCHEMA, [*SCORES, ("x", "g", None)]), "score"), SCORES[:2]
    )


def test_no_leaders_when_all_scores_are_null(frame):
    assert_rows(leaders(frame(SCHEMA, [("x", "a", None)]), "score"), [])


def test_rank_leaves_gaps_after_ties(frame):
    ranked_df = with_rank(frame(SCHEMA, SCORES), "score").select("name", "place")
    assert_rows(ranked_df, [("a", 1), ("b", 1), ("c", 3), ("d", 3), ("f", 5), ("e", 6)])


def test_top_n_applies_per_group_and_includes_ties(frame):
    def get_top_names(top_n):
        ranked_df = with_rank(frame(SCHEMA, SCORES), "score", ["league"], top_n)
        return "".join(sorted(row.name for row in ranked_df.collect()))

    assert (get_top_names(2), get_top_names(3)) == ("abf", "abcdf")
