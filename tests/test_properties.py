"""Properties: results do not depend on partitioning, and a run over many
areas equals separate runs per area."""

import pandas as pd
from pyspark.sql import functions as F

from tests.helpers import compare_frames, data_dir
from urbanheat.operators import composites, heat_index, ingest, monthly, summaries
from urbanheat.plans.study import Study


def _monthly(spark, folder):
    return Study(spark, folder).monthly_core


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _monthly(spark, folder)
        a = one.toPandas()
        ua = heat_index.uhi_index(one).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        s = Study(spark, folder)
        s.__dict__["lst_landing"] = s.lst_landing.repartition(7)
        s.__dict__["ndvi_landing"] = s.ndvi_landing.repartition(5)
        b = s.monthly_core.toPandas()
        ub = heat_index.uhi_index(s.monthly_core).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert compare_frames(a, b, rel=0, abs_=0) == []
    assert compare_frames(ua, ub, rel=0, abs_=0) == []


def test_many_areas_equal_separate_runs(spark):
    folder = data_dir("sf0.01")
    s = Study(spark, folder)
    together = s.monthly_core
    aids = [r.aid for r in together.select("aid").distinct().collect()]
    parts = []
    for aid in aids[:3]:
        lst = s.lst_landing.where(F.col("aid") == aid)
        ndvi = s.ndvi_landing.where(F.col("aid") == aid)
        alone = monthly.monthly_table(
            monthly.monthly_lst(ingest.clean_lst(composites.current_composites(lst))),
            monthly.monthly_ndvi(ingest.clean_ndvi(composites.current_composites(ndvi))),
        )
        parts.append(summaries.yearly_trend(alone).toPandas())
    want = summaries.yearly_trend(together.where(F.col("aid").isin(aids[:3]))).toPandas()
    assert compare_frames(pd.concat(parts, ignore_index=True), want, rel=0, abs_=0) == []


def test_class_counts_sum_to_classified_pixels(spark):
    from urbanheat.operators import pixels

    s = Study(spark, data_dir("sf0.001"))
    counts = pixels.class_counts(s.pixels, s.areas).groupBy("aid").agg(F.sum("pixels").alias("n"))
    cov = pixels.urban_coverage(s.pixels, s.areas)
    nulls = s.pixels.where(F.col("urban_class").isNull()).groupBy("aid").count()
    j = cov.join(counts, "aid").join(nulls, "aid", "left").fillna(0, ["count"])
    assert j.where(F.col("n") != F.col("total_pixels") - F.col("count")).count() == 0
