"""Audits of raw posts on hand-made rows: copies, versions and unusable fields."""

from forumlens.operators.cleaning import duplicate_post_ids, posts_missing_owner, quarantine_fields
from forumlens.schemas import RAW_ANSWERS, RAW_QUESTIONS


def _raw(spark):
    # Made-up export rows: exact copies, a copy differing by one trailing
    # space, NULL-only differences and unusable owner and date fields.
    questions = spark.createDataFrame(
        [
            (1, "10", "2010-01-01T00:00:00Z", "NA", 3, "t", "b"),
            (1, "10", "2010-01-01T00:00:00Z", "NA", 3, "t", "b"),
            (2, "11", "2010-01-02T00:00:00Z", None, 1, "t", None),
            (2, "11", "2010-01-02T00:00:00Z", None, 1, "t", None),
            (2, "11", "2010-01-02T00:00:00Z", None, 1, "t ", None),
            (3, "na", "2010-02-30T00:00:00Z", "2011-13-01T00:00:00Z", 0, "t", "b"),
            (4, "NA", "NA", "NA", 0, "t", "b"),
            (5, " NA ", "", None, 0, "t", "b"),
        ],
        RAW_QUESTIONS,
    )
    answers = spark.createDataFrame(
        [
            (10, "7.0", "2010-01-01 00:00:00", None, 1, "a"),
            (10, "7.0", "2010-01-01 00:00:00", None, 2, "a"),
            (11, None, None, 1, 1, "a"),
            (12, "NA", "2010-01-01T00:00:00Z", 1, 1, "a"),
        ],
        RAW_ANSWERS,
    )
    return questions, answers


def test_copies_and_versions(spark):
    q, a = _raw(spark)
    got = {(r.post_type, r.post_id): (r.row_count, r.version_count) for r in duplicate_post_ids(q, a).collect()}
    assert got == {("question", 1): (2, 1), ("question", 2): (3, 2), ("answer", 10): (2, 2)}


def test_missing_owner_marker_is_exact(spark):
    q, a = _raw(spark)
    got = sorted((r.post_type, r.post_id) for r in posts_missing_owner(q, a).collect())
    assert got == [("answer", 12), ("question", 4)]


def test_unusable_fields(spark):
    q, a = _raw(spark)
    got = sorted((r.post_type, r.post_id, r.field, r.raw_value) for r in quarantine_fields(q, a).collect())
    assert got == sorted(
        [
            ("question", 3, "OwnerUserId", "na"),
            ("question", 3, "CreationDate", "2010-02-30T00:00:00Z"),
            ("question", 3, "ClosedDate", "2011-13-01T00:00:00Z"),
            ("question", 5, "OwnerUserId", " NA "),
            ("question", 5, "CreationDate", ""),
            ("answer", 10, "OwnerUserId", "7.0"),
            ("answer", 10, "OwnerUserId", "7.0"),
            ("answer", 10, "CreationDate", "2010-01-01 00:00:00"),
            ("answer", 10, "CreationDate", "2010-01-01 00:00:00"),
            ("answer", 10, "ParentId", None),
            ("answer", 10, "ParentId", None),
        ]
    )
