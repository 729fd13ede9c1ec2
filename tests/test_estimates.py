"""Test approximate queries against exact results, and models against held-out businesses."""

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables, write_tables
from tests.helpers import row_counts, connect_duckdb
from tierhouse.models import risk
from tierhouse.operators.sketches import find_frequent_values
from tierhouse.plans.model import SCHEMAS, open_tables
from tierhouse.queries import audits, estimates
from tierhouse.queries.common_sql import COMPLETION_SECONDS, CURRENT_ORDERS
from tierhouse.queries.dimension_sql import LATEST_INDUSTRIES


@pytest.fixture
def large(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_table_profile(spark, folder):
    conn = connect_duckdb(folder)
    expected = []
    for name in SCHEMAS:
        table = conn.table(name)
        size = os.path.getsize(f"{folder}/{name}.parquet")
        expected.append(
            (name, len(table), size, len(table.columns), ",".join(table.columns))
        )
    assert row_counts(audits.table_profile(spark, folder)) == row_counts(expected)


def test_business_counts(spark, folder):
    exact = connect_duckdb(folder).sql("""
        SELECT grain, stat_time, count(DISTINCT buid) FROM (
            SELECT buid, unnest(['D', 'M', 'ALL']) AS grain, unnest([etl_time, etl_time[:6], 'ALL']) AS stat_time
            FROM biz_order_ods WHERE buid <> '') GROUP BY ALL""")
    expected = [
        (grain, period, approx_count(count))
        for grain, period, count in sorted(exact.fetchall())
    ]
    assert (
        sorted(map(tuple, estimates.approx_business_counts(spark, folder).collect()))
        == expected
    )


def test_completion_quantiles(spark, folder):
    exact = connect_duckdb(folder).sql(
        f"""
        SELECT area_code, list(took ORDER BY took)
        FROM (SELECT *, {COMPLETION_SECONDS} AS took FROM ({CURRENT_ORDERS})) WHERE took >= 0 GROUP BY ALL"""
    )
    durations = dict(exact.fetchall())
    actual = estimates.approx_completion_quantiles(spark, folder).collect()
    assert row_counts([row[:2] for row in actual]) == row_counts(
        [(area, len(values)) for area, values in durations.items()]
    )
    for area, count, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, value in enumerate(durations[area], 1)
                if value == quantile
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )


def test_hot_keys(spark, folder):
    actual = estimates.approx_hot_keys(spark, folder).collect()
    for table in estimates.BUSINESS_TABLES:
        counts = dict(
            connect_duckdb(folder)
            .sql(f"SELECT buid, count(*) FROM {table} GROUP BY buid")
            .fetchall()
        )
        total = sum(counts.values())
        hot_keys = [row for row in actual if row.table_name == table]
        assert {row.buid for row in hot_keys} >= {
            buid for buid, count in counts.items() if count >= 0.01 * total
        }
        for row in hot_keys:
            assert row.table_rows == total
            assert (
                counts[row.buid]
                >= 0.005 * total
                >= abs(row.row_estimate - counts[row.buid])
            )


def test_frequent_values_include_value_at_threshold_among_rare_values(spark):
    row_id = F.col("id")
    value = (
        F.when(row_id % 100 == 0, None)
        .when(row_id % 201 == 1, "too rare")
        .otherwise(row_id.cast("string"))
    )
    result_df = find_frequent_values(
        spark.range(400_000).select(value.alias("key")), "key", 0.01
    )
    assert list(map(tuple, result_df.collect())) == [
        (None, pytest.approx(4000, abs=1000), 400_000)
    ]


def test_column_profile(spark, folder):
    orders = connect_duckdb(folder).table("biz_order_ods")
    expected = []
    for position, (name, dtype) in enumerate(zip(orders.columns, orders.types), 1):
        string_aggs = (
            f"count(*) FILTER ({name} = ''), max(length({name}))"
            if dtype == "VARCHAR"
            else "NULL, NULL"
        )
        *exact_stats, distinct_count = orders.aggregate(
            f"count(*) - count({name}), {string_aggs}, count(DISTINCT {name})"
        ).fetchall()[0]
        expected.append((name, position, *exact_stats, approx_count(distinct_count)))
    result_df = estimates.approx_column_profile(spark, folder).orderBy(
        "column_position"
    )
    assert list(map(tuple, result_df.collect())) == expected


def test_industry_model_predicts_a_training_class_for_every_business(spark, folder):
    expected = connect_duckdb(folder).sql(f"""
        SELECT buid, CASE WHEN known IS NULL THEN 'unlabelled' WHEN buid[-1] IN ('0', '5') THEN 'test' ELSE 'train' END,
               known
        FROM (SELECT DISTINCT buid FROM biz_order_ods WHERE buid <> '') LEFT JOIN (
            SELECT buid, nullif(min(fix_industry_type), 'Z') AS known FROM ({LATEST_INDUSTRIES})
            GROUP BY buid HAVING count(DISTINCT fix_industry_type) = 1) USING (buid)""")
    predictions = estimates.industry_class_model(spark, folder).collect()
    assert row_counts([row[:3] for row in predictions]) == row_counts(
        expected.fetchall()
    )
    training_classes = {
        row.known_class for row in predictions if row.data_split == "train"
    }
    assert all(
        row.predicted_class in training_classes and 0 <= row.confidence <= 1
        for row in predictions
    )


def test_industry_model_beats_majority_baseline_on_held_out_data(spark, sample):
    test_pdf = (
        estimates.industry_class_model(spark, sample)
        .where("data_split = 'test'")
        .toPandas()
    )
    baseline_accuracy = test_pdf.known_class.value_counts(normalize=True).max()
    assert (
        test_pdf.known_class == test_pdf.predicted_class
    ).mean() >= baseline_accuracy + 0.3


@pytest.mark.parametrize(
    ("labels", "predicted"), [({"B1": "A1", "B5": "C1"}, "A"), ({"B5": "C1"}, None)]
)
def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, labels, predicted):
    names = {"B1": "bakery", "B5": "garage", "B2": None, "B3": "x"}
    tables = {
        "biz_order_ods": [
            {"buid": buid, "cust_name": name} for buid, name in names.items()
        ],
        "industry": [
            {"buid": buid, "industry_id": label} for buid, label in labels.items()
        ],
    }
    predictions_df = estimates.industry_class_model(
        spark, write_tables(tmp_path, tables)
    )
    assert [row.predicted_class for row in predictions_df.collect()] == [
        predicted
    ] * len(names)


def test_risk_model_scores_and_labels_every_active_business(spark, folder, large):
    conn = connect_duckdb(folder)
    expected = conn.sql(
        """
        SELECT DISTINCT buid, EXISTS (
            FROM biz_order_his d WHERE d.buid = v.buid AND edition <> 0 AND record_is_delete = 0
                                   AND delete_time >= '2019-02-13' AND delete_time < '2019-03-13')
        FROM biz_info v WHERE dw_beg_date <= '2019-02-12' AND dw_end_date > '2019-02-12'"""
    ).fetchall()
    scores_df = estimates.decommission_risk_model(spark, folder)
    assert row_counts(scores_df.drop("risk")) == row_counts(expected)
    assert all(0 <= row.risk <= 1 for row in scores_df.collect())

    if folder == large:
        scores_pdf = scores_df.toPandas()
        num_positives = scores_pdf.decommissioned.sum()
        num_negatives = (~scores_pdf.decommissioned).sum()
        auc = (
            scores_pdf.risk.rank()[scores_pdf.decommissioned].mean()
            - (num_positives + 1) / 2
        ) / num_negatives
        assert auc >= 0.7
        assert risk.compute_auc(scores_df) == pytest.approx(auc, abs=1e-9)


def test_features_do_not_leak_future_data(spark, tmp_path):
    as_of_date = date(2019, 2, 12)

    def build_features(name, tables):
        (tmp_path / name).mkdir()
        stored_tables = open_tables(spark, write_tables(tmp_path / name, tables))
        samples_df = risk.build_day_samples(
            stored_tables["biz_info"],
            stored_tables["biz_order_ods"],
            stored_tables["biz_order_his"],
            as_of_date,
        )
        return row_counts(samples_df.drop("decommissioned"))

    tables = generate_edge_case_tables(seed=3)
    open_end = {"dw_end_date": date(9999, 12, 31)}
    known_versions = [
        version
        for version in tables["biz_info"]
        if version["dw_beg_date"] <= as_of_date
    ]
    point_in_time_tables = {
        "biz_info": [
            version | open_end if version["dw_end_date"] > as_of_date else version
            for version in known_versions
        ],
        "biz_order_ods": [
            row for row in tables["biz_order_ods"] if row["etl_time"] <= "20190212"
        ],
        "biz_order_his": [
            row | {"delete_time": datetime(2019, 2, 20)}
            for row in tables["biz_order_his"]
        ],
    }
    assert build_features("all", tables) == build_features(
        "known", point_in_time_tables
    )


def test_auc_is_exact_with_many_distinct_scores(spark):
    label = (F.col("id") % 5 == 4).alias("decommissioned")
    scores_df = spark.range(20_000).select((F.col("id") / 20_000).alias("risk"), label)
    assert risk.compute_auc(scores_df) == pytest.approx(4001 / 8000, abs=1e-9)
