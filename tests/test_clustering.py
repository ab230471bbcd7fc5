"""Tests that k-means segments have near-optimal cost and that the lowest-spending segment is labeled high risk."""

import json

import numpy as np
import pytest

from riskloom.cli import main
from riskloom.config import LABEL, RFM
from riskloom.errors import InsufficientDataError, MissingColumnsError
from riskloom.operators.clustering import (
    Z_SCORES,
    cluster_labels,
    fit_clusters,
    segment_customers,
    segment_profiles,
)
from riskloom.plans.datasets import build_customer_dataset
from riskloom.queries import labels, segments
from riskloom.runtime import create_local_df
from riskloom.sources.tables import read_table, table_path
from tests.brute_force import min_kmeans_cost, squared_distances
from tests.support import data_dir, collect_sorted


def rfm_table(spark, *rfm_values):
    rows = [(customer, *rfm) for customer, rfm in enumerate(rfm_values)]
    return create_local_df(
        spark, rows, "customer int, recency bigint, frequency bigint, monetary double"
    )


def test_segments_are_near_optimal_converged_and_ordered_by_spend(spark):
    segments_pdf = segments.kmeans_segments(spark, data_dir("sf0.01")).toPandas()
    points = segments_pdf[list(Z_SCORES)].to_numpy()
    centroids = segments_pdf.groupby("segment")[list(Z_SCORES)].mean()
    distances = squared_distances(points, centroids.to_numpy())
    assert (
        list(centroids.index) == [0, 1, 2]
        and centroids["monetary_z"].is_monotonic_increasing
    )
    np.testing.assert_allclose(
        segments_pdf.distance**2,
        distances[segments_pdf.index, segments_pdf.segment],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.99
    assert (segments_pdf.distance**2).sum() <= 1.05 * min_kmeans_cost(points, 3)


def test_centers_are_refined_on_all_customers_even_with_coarse_grid(spark):
    customers_df = segments.rfm_zscore(spark, data_dir("sf0.01"))
    points = customers_df.toPandas()[list(Z_SCORES)].to_numpy()
    fit = fit_clusters(customers_df, [3], cells_per_unit=1)[3]
    assignments = squared_distances(points, np.array(fit.centers)).argmin(axis=1)
    distances = squared_distances(
        points,
        np.array([points[assignments == cluster].mean(axis=0) for cluster in range(3)]),
    )
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.99
    assert fit.cost == pytest.approx(
        distances[np.arange(len(points)), assignments].sum()
    )
    assert fit.cost <= 1.1 * min_kmeans_cost(points, 3)


def test_configured_dataset_values_are_independent_of_column_names(spark, tmp_path):
    folder = data_dir("sf0.001")
    dataset_df = segments.configured_dataset_job(spark, folder)
    assert dataset_df.schema.simpleString() == (
        "struct<buyer_id:bigint,idle_days:bigint,order_count:bigint,spend:double,"
        "segment:int,low_spender:int,side:string>"
    )
    buyers_pdf = dataset_df.toPandas()
    assert buyers_pdf.groupby("segment").spend.mean().is_monotonic_increasing
    assert (buyers_pdf.low_spender == (buyers_pdf.segment == 0)).all() and (
        buyers_pdf.side == "test"
    ).sum() == -(-len(buyers_pdf) // 5)

    source_columns = {
        "customer": "o_custkey",
        "time": "o_orderdate",
        "amount": "o_totalprice",
    }
    (tmp_path / "config.json").write_text(
        json.dumps(
            {"snapshot": "2001-01-01", "source": source_columns, "rfm": RFM[::-1]}
        )
    )
    main(
        [
            "dataset",
            table_path(folder, "orders"),
            str(tmp_path / "config.json"),
            str(tmp_path / "dataset"),
        ]
    )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "dataset"))
    ) == collect_sorted(dataset_df)
    with pytest.raises(MissingColumnsError, match="o_totalprice"):
        build_customer_dataset(
            read_table(spark, folder, "orders").drop("o_totalprice"),
            segments.BUYER_DATASET,
        )


def test_profiles_cover_all_customers_with_near_optimal_cost_for_each_k(spark):
    folder = data_dir("sf0.001")
    points = segments.rfm_zscore(spark, folder).toPandas()[list(Z_SCORES)].to_numpy()
    profiles_pdf = (
        segments.cluster_count_sweep(spark, folder).orderBy("segment").toPandas()
    )
    assert set(profiles_pdf.k) == {2, 3, 4, 5, 6}
    for k, group in profiles_pdf.groupby("k"):
        assert (
            list(group.segment) == list(range(k))
            and group.mean_monetary.is_monotonic_increasing
        )
        assert {group.customer_count.sum(), *group.total_customers} == {len(points)}
        assert group.segment_cost.sum() == pytest.approx(
            min_kmeans_cost(points, k), rel=0.1
        )


def test_lowest_spender_is_high_risk_even_if_most_active(spark):
    labeled_df = cluster_labels(
        rfm_table(spark, (17, 2, 300.0), (12, 2, 110.0), (22, 1, 500.0))
    )
    assert labeled_df.columns == ["customer", *RFM, LABEL]
    assert collect_sorted(labeled_df.select("customer", LABEL)) == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]


def test_outlier_does_not_collapse_other_clusters(spark):
    inliers = [
        (1, 1, float(base + offset)) for base in (100, 900) for offset in range(20)
    ]
    renamed_df = rfm_table(spark, *inliers, (1, 1, 1e7)).toDF(
        "customer", "idle", "visits", "spend"
    )
    segmented_df = segment_customers(renamed_df, columns=renamed_df.columns[1:])
    assert [
        segment
        for _, segment in collect_sorted(segmented_df.select("customer", "segment"))
    ] == [0] * 20 + [1] * 20 + [2]


def test_too_few_distinct_customers(spark):
    two_points_df = rfm_table(spark, (1, 1, 5.0), (1, 1, 5.0), (9, 1, 7.0))
    with pytest.raises(InsufficientDataError, match="distinct"):
        segment_customers(two_points_df)
    with pytest.raises(InsufficientDataError, match="found 2"):
        cluster_labels(two_points_df.where("customer > 0"))
    assert collect_sorted(cluster_labels(two_points_df).select("customer", LABEL)) == [
        (0, 1),
        (1, 1),
        (2, 0),
    ]
    assert collect_sorted(
        segment_profiles(two_points_df, [2, 3]).select("k", "customer_count")
    ) == [(2, 1), (2, 2)]


def test_label_agreement_cross_tabulates_rank_and_cluster_labels(spark):
    folder = data_dir("sf0.001")
    clustered_df = segments.cluster_label_job(spark, folder).selectExpr(
        "customer_id", f"{LABEL} AS cluster_label"
    )
    joined_pdf = (
        labels.rfm_risk_labels(spark, folder)
        .join(clustered_df, "customer_id")
        .toPandas()
    )
    agreement = segments.label_agreement(spark, folder).collect()
    assert len(agreement) == 4
    for row in agreement:
        rank_group = joined_pdf[joined_pdf[LABEL] == row.rank_label]
        members = rank_group[rank_group.cluster_label == row.cluster_label]
        assert (row.rank_label_total, row.customer_count) == (
            len(rank_group),
            len(members),
        )
        assert list(row[4:]) == (
            pytest.approx(list(members[list(RFM)].mean()))
            if len(members)
            else [None] * 3
        )
