"""Parsers of pair, feature, labeled and flower lines, on made-up lines with odd rows.

Every line below is made up for the test.
"""

from tallfit.sources.text_lines import (
    distinct_lines,
    parse_feature_lines,
    parse_flower_lines,
    parse_labeled_lines,
    parse_pair_lines,
)


def _lines(spark, rows, dim=None):
    if dim is None:
        return spark.createDataFrame(rows, "line_id bigint, dataset_id bigint, line string")
    return spark.createDataFrame([(*r, dim) for r in rows], "line_id bigint, dataset_id bigint, line string, dim int")


def test_pair_lines_split_records_and_fields(spark):
    rows = [
        (1, 7, "3\t0.25\r"),
        (2, 7, "  1.0   2.0  extra"),
        (3, 7, "0 0.1\r1 0.2\r2 0.3"),  # several records joined by bare CR
        (4, 7, "   \t  "),
        (5, 7, None),
        (6, 7, "1 2"),  # no-break space is not a separator
        (7, 7, "NaN 1"),
        (8, 7, "5"),
        (8, 7, "5"),
    ]
    out = parse_pair_lines(distinct_lines(_lines(spark, rows))).orderBy("line_id", "rec_no").collect()
    valid = [(r["line_id"], r["rec_no"], r["x"], r["y"]) for r in out if r["valid"]]
    assert valid == [(1, 0, 3.0, 0.25), (2, 0, 1.0, 2.0), (3, 0, 0.0, 0.1), (3, 1, 1.0, 0.2), (3, 2, 2.0, 0.3)]
    reasons = {r["line_id"]: r["reason"] for r in out if not r["valid"]}
    assert reasons == {6: "too_few_fields", 7: "bad_number", 8: "too_few_fields"}


def test_feature_lines_need_exact_width(spark):
    rows = [(1, 9, " 1 2\t3 "), (2, 9, "1 2"), (3, 9, "1 2 3 4"), (4, 9, "1 x 3"), (5, 9, "\t")]
    out = {r["line_id"]: r for r in parse_feature_lines(_lines(spark, rows, dim=2)).collect()}
    assert out[1]["valid"] and out[1]["features"] == [1.0, 2.0] and out[1]["label"] == 3.0
    assert out[2]["reason"] == "wrong_width" and out[3]["reason"] == "wrong_width"
    assert out[4]["reason"] == "bad_number"
    assert 5 not in out


def test_labeled_lines_keep_every_feature(spark):
    rows = [
        (1, 3, "1.5,1 2 3"), (2, 3, " 2 , 1  2 3 \r"), (3, 3, "1,2,3 4 5"), (4, 3, "1"),
        (5, 3, "NaN,1 2 3"), (6, 3, "1,1\t2 3"), (7, 3, "1,1 2"),
    ]
    out = {r["line_id"]: r for r in parse_labeled_lines(_lines(spark, rows, dim=3)).collect()}
    assert out[1]["features"] == [1.0, 2.0, 3.0] and out[1]["label"] == 1.5
    assert out[2]["valid"] and out[2]["label"] == 2.0
    assert out[3]["reason"] == "comma_count" and out[4]["reason"] == "comma_count"
    assert out[5]["reason"] == "bad_label"
    assert out[6]["reason"] == "wrong_width"  # a tab is not a feature separator
    assert out[7]["reason"] == "wrong_width"


def test_flower_lines_name_is_optional_and_kept_as_is(spark):
    rows = [
        (1, 4, "3.9,2.2,0.8,0.4,sedgewort"), (2, 4, "1,2,3,4"), (3, 4, " 1 ,2,3,4,  SEDGEWORT \r"),
        (4, 4, "len_a,wid_a,len_b,wid_b,kind"), (5, 4, "1,2,?,4,x"), (6, 4, "1,2,3,4,,extra"),
        (7, 4, "1,2,3"),
    ]
    out = {r["line_id"]: r for r in parse_flower_lines(_lines(spark, rows)).collect()}
    assert out[1]["features"] == [3.9, 2.2, 0.8, 0.4] and out[1]["name"] == "sedgewort"
    assert out[2]["valid"] and out[2]["name"] is None
    assert out[3]["name"] == "SEDGEWORT"
    assert not out[4]["valid"] and not out[5]["valid"] and not out[7]["valid"]
    assert out[6]["valid"] and out[6]["name"] is None
