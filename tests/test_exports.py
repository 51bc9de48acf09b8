"""Export checks on small made-up tables."""

from tablelab.plans import exports


def _save(spark, folder, credits, films):
    spark.createDataFrame(films, "film_id bigint, rating string, wins_noms string, budget string, votes string") \
        .write.parquet(f"{folder}/films.parquet")
    spark.createDataFrame(credits, "film_id bigint, cast_id bigint, cast_name string, credit_order int") \
        .write.parquet(f"{folder}/film_credits.parquet")


def test_rows_are_set_aside_by_their_first_problem(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exports, "_BLOCK", 2)
    films = [(1, "7.5", " 3 ", "2.2E+07", "10"), (2, None, "3", "4", "5"), (3, "7", "n/a", "4", "5")]
    credits = [(1, 7, "Ann", 0)] * 5 + [(9, 7, None, 0)] * 2 + [(1, 8, "  ", 1), (None, 8, "Bo", 1), (2, 8, "Bo", None)]
    _save(spark, tmp_path, credits, films)
    got = {(r.table_name, r.problem): (r.n_rows, r.share) for r in exports.film_export_audit(spark, str(tmp_path)).collect()}
    assert got == {("films", "bad_number"): (2, 2 / 3), ("films", "ok"): (1, 1 / 3),
                   ("film_credits", "repeat"): (5, 0.5), ("film_credits", "unknown_film"): (2, 0.2),
                   ("film_credits", "no_name"): (1, 0.1), ("film_credits", "ok"): (2, 0.2)}
    assert sorted(map(tuple, spark.table("film_credits_clean").collect())) == [(1, 7, "Ann", 0), (2, 8, "Bo", None)]
    assert spark.table("film_credits_quarantine").count() == 8
    assert [r.film_id for r in spark.table("films_clean").collect()] == [1]


def test_empty_exports(spark, tmp_path):
    _save(spark, tmp_path, [], [])
    got = exports.film_export_audit(spark, str(tmp_path)).collect()
    assert len(got) == 6 and all(r.n_rows == 0 and r.share is None for r in got)
