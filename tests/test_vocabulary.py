"""Tests for long-format term weights, using synthetic text."""

from pytest import approx

from tabsmith.operators import vocabulary


def test_term_weight_partition_count_scales_with_text_size(spark, monkeypatch):
    def make_documents(num_rows):
        return spark.range(0, num_rows, 1, 1).selectExpr("id", "'aa aa bbbb' AS body")

    monkeypatch.setattr(vocabulary, "_TEXT_BYTES_PER_TASK", 100)
    fitted_vocabulary = vocabulary.fit_vocabulary(
        make_documents(5), ["body"], [(0.0, 1.0)]
    )
    for num_rows in (120, 240):
        weights_df = fitted_vocabulary.weights(make_documents(num_rows), "id", "body")
        assert weights_df.rdd.getNumPartitions() == num_rows // 10
        actual = sorted(row.weight for row in weights_df.collect())
        assert actual == approx([1 / 5**0.5] * num_rows + [2 / 5**0.5] * num_rows)
