import pytest

from loadwright.llm.bloom import apply_with_bloom_prefilter


@pytest.mark.parametrize(
    "blocks, least, most", [(1 << 21, 101, 101), (8, 102, 2000), (2, 10_001, 10_001)]
)
def test_filter_saturation_shuffles_more_rows_without_changing_result(
    spark, monkeypatch, blocks, least, most
):
    monkeypatch.setattr("loadwright.llm.bloom.MOST_BLOCKS", blocks)
    df = spark.range(10_001, numPartitions=2).selectExpr(
        "struct(nullif(id, 0) AS id) AS key", "id AS number"
    )
    blocklist_df = df.filter("number % 100 = 0").select("key")
    candidate_counts = []

    def anti_join(candidates_df):
        candidate_counts.append(candidates_df.count())
        return candidates_df.join(blocklist_df, "key", "left_anti")

    result_df = apply_with_bloom_prefilter(df, blocklist_df, ["key"], anti_join)
    assert sorted(row.number for row in result_df.collect()) == [
        number for number in range(10_001) if number % 100
    ]
    assert least <= candidate_counts[0] <= most
