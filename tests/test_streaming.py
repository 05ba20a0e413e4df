"""Streams over several arriving files end with the batch result."""

from gensel.plans.common import read_table
from gensel.sources.roster import FeatureCatalog, parse_roster
from gensel.streaming import jobs as S


def test_ingest_and_tag_counts_over_many_files(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    lines = read_table(spark, base, "roster_lines")
    landing = str(tmp_path / "landing")
    lines.repartition(5, "feed", "line_no").write.parquet(landing)
    cat = FeatureCatalog.from_table(read_table(spark, base, "feature_catalog"))
    stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    q = S.start_roster_ingest(stream, cat, str(tmp_path / "typed"), str(tmp_path / "bad"), str(tmp_path / "ck1"))
    q.awaitTermination()
    typed, bad = parse_roster(lines, cat)
    got = spark.read.parquet(str(tmp_path / "typed")).drop("batch_id")
    assert got.exceptAll(typed).count() == 0 and typed.exceptAll(got).count() == 0
    assert spark.read.parquet(str(tmp_path / "bad")).count() == bad.count()

    stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 2).parquet(landing)
    q = S.start_tag_counts(stream, cat, str(tmp_path / "counts"), str(tmp_path / "ck2"))
    q.awaitTermination()
    streamed = spark.read.parquet(str(tmp_path / "counts"))
    batch = S.tag_counts(typed)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_history_upsert_is_idempotent(spark, data_root, tmp_path):
    from gensel.sources.history import collapse_history

    base = f"{data_root}/odd"
    scores = read_table(spark, base, "candidate_scores")
    landing = str(tmp_path / "scores")
    scores.repartition(4).write.parquet(landing)
    for ck in ("ck_a", "ck_b"):  # the second, fresh stream replays every row into the same table
        stream = spark.readStream.schema(scores.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        S.start_history_append(stream, str(tmp_path / "hist"), str(tmp_path / f"stage_{ck}"), str(tmp_path / ck)).awaitTermination()
    got = spark.read.parquet(str(tmp_path / "hist")).select(*collapse_history(scores).columns)
    want = collapse_history(scores)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
