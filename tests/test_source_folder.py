"""Which months' files a source folder holds."""

from tripflow.plans.source_jobs import source_folder_coverage


def test_only_exact_names_count(spark, tmp_path):
    # Made-up source files: one month in place, the others named almost right.
    for name in ("yellow_tripdata_2023_08.parquet", "yellow_tripdata_2023_09_v2.parquet", "Green_tripdata_2023_09.parquet",
                 "fhv_tripdata_2023_9.parquet", "notes.txt"):
        (tmp_path / name).touch()
    (tmp_path / "fhvhv_tripdata_2023_09.parquet").mkdir()
    got = source_folder_coverage(spark, str(tmp_path), run_date="2023-12-15").collect()
    assert {(r.dataset, r.year, r.month) for r in got if r.available} == {("yellow", 2023, 8), ("fhvhv", 2023, 9)}
    assert len(got) == 156 + 120 + 59 + 57
    assert {r.address for r in got if (r.dataset, r.year, r.month) == ("green", 2023, 9)} == {"green_tripdata_2023_09.parquet"}
    other = source_folder_coverage(spark, str(tmp_path / "absent"), "{year}-{month}.{dataset}", "2023-12-15")
    assert {r.available for r in other.collect()} == {False}
