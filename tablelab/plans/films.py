"""Queries over the film catalogue (``films``) and its cast credits (``film_credits``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions import scales
from tablelab.functions.numbers import parse_number
from tablelab.operators import reports, search, search_index
from tablelab.operators.relational import top_k
from tablelab.session import work_path
from tablelab.sources.catalog import describe_tables, publish_bucketed, publish_table
from tablelab.sources.delimited import read_delimited, write_delimited
from tablelab.sources.tables import read_table

#: Credit rows of one bucket in tables that are stored by film.
BUCKET_ROWS = 2_000_000


def _films(spark, tables_dir):
    return read_table(spark, tables_dir, "films")


def _credits(spark, tables_dir):
    return read_table(spark, tables_dir, "film_credits")


# ---------------------------------------------------------------- catalogue load and checks

def load_film_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish catalog_films (clustered by score and by film_id) and catalog_credits (clustered by
    cast_id), replacing earlier versions, and describe them."""
    publish_table(_films(spark, tables_dir), "catalog_films", ["score", "film_id"])
    publish_table(_credits(spark, tables_dir), "catalog_credits", ["cast_id"])
    return describe_tables(spark, ["catalog_films", "catalog_credits"])


def film_score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film count, scored count, and mean, minimum and maximum score."""
    s = reports.summarize(_films(spark, tables_dir), "score")
    return s.select(F.col("n_rows").alias("n_films"), "n_scored", "avg_score", "min_score", "max_score")


FILM_SCORE_SUMMARY_SQL = """
SELECT COUNT(*) AS n_films, COUNT(score) AS n_scored, AVG(score)::DOUBLE AS avg_score,
       MIN(score) AS min_score, MAX(score) AS max_score FROM films
"""


def score_share_above(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of all films scored strictly above 50."""
    return reports.share_above(_films(spark, tables_dir), "score", 50)


SCORE_SHARE_ABOVE_SQL = """
SELECT CASE WHEN COUNT(*) = 0 THEN NULL
            ELSE 100.0 * COUNT(*) FILTER (WHERE score > 50) / COUNT(*) END::DOUBLE AS prop FROM films
"""


def top_films_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven highest-scored films, by score, then title, then id."""
    films = _films(spark, tables_dir).filter(F.col("score").isNotNull())
    order = [F.col("score").desc(), F.col("title").asc(), F.col("film_id").asc()]
    return top_k(films, order, 7).select(F.col("rank").cast("int"), "film_id", "title", "score")


TOP_FILMS_BY_SCORE_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY score DESC, title ASC, film_id ASC) AS INTEGER) AS rank,
       film_id, title, score
FROM films WHERE score IS NOT NULL ORDER BY score DESC, title ASC, film_id ASC LIMIT 7
"""


def most_active_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five cast members with the most credit rows."""
    return reports.most_active_members(_credits(spark, tables_dir), 5)


MOST_ACTIVE_MEMBERS_SQL = """
SELECT cast_id, MIN(cast_name) AS cast_name, COUNT(*) AS credit_count
FROM film_credits GROUP BY cast_id ORDER BY credit_count DESC, cast_id ASC LIMIT 5
"""


def top_rated_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean high score of members with more than two credits, top ten."""
    return reports.top_rated_members(_credits(spark, tables_dir), _films(spark, tables_dir))


TOP_RATED_MEMBERS_SQL = """
WITH q AS (SELECT cast_id, MIN(cast_name) AS cast_name FROM film_credits
           GROUP BY cast_id HAVING COUNT(*) > 2),
s AS (SELECT c.cast_id, AVG(f.score)::DOUBLE AS avg_score FROM film_credits c
      JOIN films f ON c.film_id = f.film_id WHERE f.score > 50 GROUP BY c.cast_id)
SELECT q.cast_id, q.cast_name, s.avg_score FROM q JOIN s ON q.cast_id = s.cast_id
ORDER BY avg_score DESC, cast_name ASC NULLS LAST, cast_id ASC LIMIT 10
"""


def _strong(spark, tables_dir):
    return reports.strong_collaborations(_credits(spark, tables_dir), _films(spark, tables_dir))


def strong_collaborations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member pairs sharing more than two films whose mean film score exceeds 40."""
    return _strong(spark, tables_dir)


STRONG_COLLABORATIONS_SQL = """
SELECT a.cast_id AS cast_a, b.cast_id AS cast_b, COUNT(*) AS item_count, AVG(f.score)::DOUBLE AS avg_score
FROM film_credits a JOIN film_credits b ON a.film_id = b.film_id AND a.cast_id < b.cast_id
JOIN films f ON f.film_id = a.film_id
GROUP BY a.cast_id, b.cast_id HAVING COUNT(*) > 2 AND AVG(f.score) > 40
"""


def best_collaborators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five members whose strong collaborations have the highest mean pair score."""
    return reports.best_collaborators(_strong(spark, tables_dir), _credits(spark, tables_dir), 5)


BEST_COLLABORATORS_SQL = f"""
WITH p AS ({STRONG_COLLABORATIONS_SQL}),
m AS (SELECT cast_a AS cast_id, avg_score FROM p UNION ALL SELECT cast_b, avg_score FROM p),
s AS (SELECT cast_id, AVG(avg_score) AS collaboration_score FROM m GROUP BY cast_id),
n AS (SELECT cast_id, MIN(cast_name) AS cast_name FROM film_credits GROUP BY cast_id)
SELECT s.cast_id, n.cast_name, s.collaboration_score FROM s LEFT JOIN n ON s.cast_id = n.cast_id
ORDER BY collaboration_score DESC, cast_name ASC NULLS LAST, cast_id ASC LIMIT 5
"""


#: The strong collaborations as a view: repeated credits are counted once and multiplied.
GOOD_COLLABORATION_VIEW = """
WITH c AS (SELECT film_id, cast_id, COUNT(*) AS n FROM parquet.`{credits}` GROUP BY film_id, cast_id),
p AS (SELECT a.cast_id AS cast_id_1, b.cast_id AS cast_id_2, a.n * b.n AS n, f.score
      FROM c a JOIN c b ON a.film_id = b.film_id AND a.cast_id < b.cast_id
      JOIN parquet.`{films}` f ON f.film_id = a.film_id)
SELECT cast_id_1, cast_id_2, SUM(n) AS movie_count,
       SUM(n * score) / SUM(CASE WHEN score IS NOT NULL THEN n END) AS average_movie_score
FROM p GROUP BY cast_id_1, cast_id_2 HAVING movie_count > 2 AND average_movie_score > 40
"""
CAST_COLLABS_VIEW = """
SELECT cast_id_1 AS cast_id FROM good_collaboration UNION SELECT cast_id_2 FROM good_collaboration
"""


def collaboration_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish good_collaboration and cast_collabs as views over the film tables, and describe them.

    One row per view column: view_name, column_name, position, data_type, row_count, and on
    average_movie_score its mean over the view.
    """
    root = tables_dir.rstrip("/")
    source = GOOD_COLLABORATION_VIEW.format(credits=f"{root}/film_credits.parquet", films=f"{root}/films.parquet")
    spark.sql(f"CREATE OR REPLACE VIEW good_collaboration AS {source}")
    spark.sql(f"CREATE OR REPLACE VIEW cast_collabs AS {CAST_COLLABS_VIEW}")
    mean = spark.table("good_collaboration").agg(F.avg("average_movie_score").alias("mean"))
    listed = describe_tables(spark, ["good_collaboration", "cast_collabs"]).withColumnRenamed("table_name", "view_name")
    on_score = F.when(F.col("column_name") == "average_movie_score", F.col("mean"))
    return scales.with_global(listed, mean).withColumn("mean_value", on_score).drop("mean")


def collaborating_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct members on either side of a strong collaboration."""
    return reports.collaborating_members(_strong(spark, tables_dir))


COLLABORATING_MEMBERS_SQL = f"""
WITH p AS ({STRONG_COLLABORATIONS_SQL})
SELECT cast_a AS cast_id FROM p UNION SELECT cast_b FROM p
"""


def incident_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every strong collaboration attached to each of its two members."""
    return reports.incident_pairs(_strong(spark, tables_dir))


INCIDENT_PAIRS_SQL = f"""
WITH p AS ({STRONG_COLLABORATIONS_SQL})
SELECT cast_a AS cast_id, cast_a, cast_b, avg_score FROM p
UNION ALL SELECT cast_b, cast_a, cast_b, avg_score FROM p
"""


def frequent_member_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit rows of members having more than two credit rows, repeats kept."""
    return reports.frequent_members(_credits(spark, tables_dir), 2) \
        .select("film_id", "cast_id", "cast_name", "credit_order")


FREQUENT_MEMBER_CREDITS_SQL = """
SELECT film_id, cast_id, cast_name, credit_order FROM film_credits
WHERE cast_id IN (SELECT cast_id FROM film_credits GROUP BY cast_id HAVING COUNT(*) > 2)
"""


def credit_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each credit row with its film's title and score."""
    return reports.member_scores(_credits(spark, tables_dir), _films(spark, tables_dir)) \
        .select("film_id", "cast_id", "cast_name", "credit_order", "title", "score")


CREDIT_SCORES_SQL = """
SELECT c.film_id, c.cast_id, c.cast_name, c.credit_order, f.title, f.score
FROM film_credits c JOIN films f ON c.film_id = f.film_id
"""


def bucketed_credit_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each credit row with its film's title and score, joined bucket by bucket from tables stored by film."""
    films, credits = _films(spark, tables_dir).select("film_id", "title", "score"), _credits(spark, tables_dir)
    buckets = max(1, -(-credits.count() // BUCKET_ROWS))
    publish_bucketed(films, "films_by_film", "film_id", buckets)
    publish_bucketed(credits, "credits_by_film", "film_id", buckets)
    # The hint keeps both sides where they are at any size.
    return reports.member_scores(spark.table("credits_by_film"), spark.table("films_by_film").hint("merge")) \
        .select("film_id", "cast_id", "cast_name", "credit_order", "title", "score")


def cooccurring_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of credit rows on the same film, lower cast id first."""
    return reports.cooccurring_pairs(_credits(spark, tables_dir))


COOCCURRING_PAIRS_SQL = """
SELECT a.film_id, a.cast_id AS cast_a, b.cast_id AS cast_b
FROM film_credits a JOIN film_credits b ON a.film_id = b.film_id AND a.cast_id < b.cast_id
"""


# ---------------------------------------------------------------- popularity and discovery

def flag_above_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films flagged 1 when their popularity is strictly above the mean popularity."""
    return reports.flag_above_mean(_films(spark, tables_dir).select("film_id", "popularity"), "popularity")


FLAG_ABOVE_MEAN_SQL = """
SELECT film_id, popularity,
       CAST(CASE WHEN popularity IS NULL THEN NULL WHEN popularity > (SELECT AVG(popularity) FROM films)
            THEN 1 ELSE 0 END AS INTEGER) AS above FROM films
"""


def film_point_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points of films by score and popularity: place on a 600 x 400 chart, radius, mean split, lowest point's label."""
    points = (_films(spark, tables_dir).filter("score IS NOT NULL AND popularity IS NOT NULL")
              .select("film_id", F.col("score").cast("double").alias("x"), F.col("popularity").alias("y")))
    stats = points.agg(F.avg("x").alias("_mean"), F.max("x").alias("_x"), F.max("y").alias("_y"),
                       F.min(F.struct("y", "film_id"))["film_id"].alias("_lowest"))
    x, y, least = F.col("x"), F.col("y"), F.lit(10.0)
    lowest = F.concat(F.lit("Y Min: "), F.round(y, 3).cast("decimal(30,3)").cast("string"))
    return scales.with_global(points, stats).select(
        "film_id", scales.linear(x, least, F.col("_x"), (30.0, 570.0)).alias("x_pos"),
        scales.linear(y, least, F.col("_y"), (370.0, 30.0)).alias("y_pos"),
        scales.scaled_magnitude(x, y, least, F.lit(250.0), (1.0, 5.0)).alias("radius"),
        (x > F.col("_mean")).cast("int").alias("above_mean"),
        F.when(F.col("film_id") == F.col("_lowest"), lowest).alias("label"))


def least_popular_film(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one film of minimum popularity (nulls last, then lowest id)."""
    order = [F.col("popularity").asc_nulls_last(), F.col("film_id").asc()]
    return top_k(_films(spark, tables_dir), order, 1, rank_col=None).select("film_id", "title", "popularity")


LEAST_POPULAR_FILM_SQL = """
SELECT film_id, title, popularity FROM films ORDER BY popularity ASC NULLS LAST, film_id ASC LIMIT 1
"""


def discover(films: DataFrame, genre: int = 18, since: str = "2004-01-01", k: int = 350) -> DataFrame:
    """The ``k`` most popular films of ``genre`` released on or after ``since``, excluding
    adult and video entries; ranked, ties to the lower id."""
    kept = films.filter(F.array_contains("genre_ids", genre) & (F.col("release_date") >= F.lit(since).cast("date"))
                        & ~F.col("adult") & ~F.col("video") & F.col("popularity").isNotNull())
    order = [F.col("popularity").desc(), F.col("film_id").asc()]
    return top_k(kept, order, k).select(F.col("rank").cast("int"), "film_id", "title", "popularity")


def discover_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 350 most popular drama films released since 2004, excluding adult and video entries."""
    return discover(_films(spark, tables_dir))


DISCOVER_FILMS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY popularity DESC, film_id ASC) AS INTEGER) AS rank,
       film_id, title, popularity FROM films
WHERE list_contains(genre_ids, 18) AND release_date >= DATE '2004-01-01' AND NOT adult AND NOT video
  AND popularity IS NOT NULL
ORDER BY popularity DESC, film_id ASC LIMIT 350
"""


# ---------------------------------------------------------------- chart measures and scales

# A plain or signed decimal with optional exponent, after trimming blanks.
_NUM_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _sql_num(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}), '{_NUM_RE}') "
            f"THEN TRY_CAST(trim({col}) AS DOUBLE) END")


def film_measures_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text measures of each film as numbers; bad text becomes null."""
    f = _films(spark, tables_dir)
    return f.select("film_id", *[parse_number(c).alias(c) for c in ("rating", "wins_noms", "budget", "votes")],
                    "is_good_rating")


FILM_MEASURES_CAST_SQL = f"""
SELECT film_id, {_sql_num('rating')} AS rating, {_sql_num('wins_noms')} AS wins_noms,
       {_sql_num('budget')} AS budget, {_sql_num('votes')} AS votes, is_good_rating FROM films
"""


def film_scatter_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points of five scatter charts, 800 x 500 each: film ratings against awards, budget and votes.

    A chart has a point for every film that has both numbers.  Awards are drawn on a linear, a
    square-root and a logarithmic axis; among the votes, a symbol grows with the film's awards.
    """
    measures = film_measures_cast(spark, tables_dir)
    columns = ("rating", "wins_noms", "budget", "votes")
    top = {c: F.col(f"_{c}") for c in columns}
    f = scales.with_global(measures, measures.agg(*[F.max(c).alias(f"_{c}") for c in columns]))
    share = {c: F.try_divide(F.col(c), top[c]) for c in columns}
    wins = F.col("wins_noms")
    powers = F.try_divide(F.log10(F.greatest(wins, F.lit(0.1))) + 1, F.ceil(F.log10(top["wins_noms"])) + 1)
    heights = [("wins", "wins_noms", share["wins_noms"]), ("budget", "budget", share["budget"]),
               ("votes", "votes", share["votes"]),
               ("wins_sqrt", "wins_noms", F.when(share["wins_noms"] >= 0, F.sqrt(share["wins_noms"]))),
               ("wins_log", "wins_noms", powers)]
    points = F.array(*[
        F.struct(F.lit(chart).alias("chart"), F.col(measure).alias("v"), (460 - 420 * h).alias("y_pos"),
                 (10 + 290 * share["wins_noms"] if chart == "votes" else F.lit(20.0)).alias("size"))
        for chart, measure, h in heights])
    symbol = F.when(F.col("is_good_rating") == 0, "circle").when(F.col("is_good_rating") == 1, "cross")
    return (f.filter("rating IS NOT NULL")
            .select("film_id", (40 + 720 * share["rating"]).alias("x_pos"), symbol.alias("symbol"), F.inline(points))
            .filter("v IS NOT NULL").select("chart", "film_id", "x_pos", "y_pos", "symbol", "size"))


FILM_SCATTER_CHARTS_SQL = f"""
WITH f AS ({FILM_MEASURES_CAST_SQL}),
m AS (SELECT MAX(rating) AS r, MAX(wins_noms) AS w, MAX(budget) AS b, MAX(votes) AS v FROM f),
p AS (
  SELECT 'wins' AS chart, f.*, wins_noms / nullif(w, 0) AS h FROM f, m WHERE wins_noms IS NOT NULL
  UNION ALL SELECT 'budget', f.*, budget / nullif(b, 0) FROM f, m WHERE budget IS NOT NULL
  UNION ALL SELECT 'votes', f.*, votes / nullif(v, 0) FROM f, m WHERE votes IS NOT NULL
  UNION ALL SELECT 'wins_sqrt', f.*, CASE WHEN wins_noms / nullif(w, 0) >= 0 THEN sqrt(wins_noms / w) END
    FROM f, m WHERE wins_noms IS NOT NULL
  UNION ALL SELECT 'wins_log', f.*, CASE WHEN w > 0 THEN
    (log10(greatest(wins_noms, 0.1)) + 1) / nullif(ceil(log10(w)) + 1, 0) END FROM f, m WHERE wins_noms IS NOT NULL)
SELECT chart, film_id, 40 + 720 * rating / nullif(r, 0) AS x_pos, 460 - 420 * h AS y_pos,
       CASE is_good_rating WHEN 0 THEN 'circle' WHEN 1 THEN 'cross' END AS symbol,
       CASE WHEN chart = 'votes' THEN 10 + 290 * wins_noms / nullif(w, 0) ELSE 20 END::DOUBLE AS size
FROM p, m WHERE rating IS NOT NULL
"""


def scale_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wins and nominations rescaled linearly from [0, data maximum] onto [0, 1], unclamped."""
    x = _films(spark, tables_dir).select("film_id", parse_number("wins_noms").alias("x"))
    top = x.agg(F.max("x").alias("_hi"))
    return scales.with_global(x, top).select(
        "film_id", scales.linear(F.col("x"), F.lit(0.0), F.col("_hi")).alias("scaled"))


SCALE_LINEAR_SQL = f"""
WITH x AS (SELECT film_id, {_sql_num('wins_noms')} AS x FROM films),
m AS (SELECT MAX(x) AS hi FROM x)
SELECT film_id, CASE WHEN hi <> 0 THEN x / hi END AS scaled FROM x, m
"""


def scale_sqrt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budgets rescaled by square root relative to the largest budget."""
    x = _films(spark, tables_dir).select("film_id", parse_number("budget").alias("x"))
    top = x.agg(F.max("x").alias("_hi"))
    return scales.with_global(x, top).select("film_id", scales.sqrt_ratio(F.col("x"), F.col("_hi")).alias("scaled"))


SCALE_SQRT_SQL = f"""
WITH x AS (SELECT film_id, {_sql_num('budget')} AS x FROM films),
m AS (SELECT MAX(x) AS hi FROM x)
SELECT film_id, CASE WHEN x >= 0 AND hi > 0 THEN sqrt(x) / sqrt(hi) END AS scaled FROM x, m
"""


def scale_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote counts on a clamped log scale over a domain widened to powers of ten."""
    x = _films(spark, tables_dir).select("film_id", parse_number("votes").alias("x"))
    c = F.greatest(F.col("x"), F.lit(0.1))
    dom = x.filter("x is not null").agg(F.floor(F.log10(F.min(c))).alias("_lo"), F.ceil(F.log10(F.max(c))).alias("_hi"))
    return scales.with_global(x, dom).select(
        "film_id", scales.log_widened(F.col("x"), F.col("_lo"), F.col("_hi"), 0.1).alias("scaled"))


SCALE_LOG_SQL = f"""
WITH x AS (SELECT film_id, {_sql_num('votes')} AS x FROM films),
m AS (SELECT floor(log10(MIN(greatest(x, 0.1)))) AS lo, ceil(log10(MAX(greatest(x, 0.1)))) AS hi FROM x
      WHERE x IS NOT NULL)
SELECT film_id, CASE WHEN x IS NULL THEN NULL WHEN hi = lo THEN 0.0
  ELSE least(greatest((log10(greatest(x, 0.1)) - lo) / (hi - lo), 0.0), 1.0) END AS scaled FROM x, m
"""


# ---------------------------------------------------------------- files

def delimited_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film ids, titles and scores written as quoted headerless CSV and read back typed."""
    out = work_path(spark, "film_titles_csv")
    write_delimited(_films(spark, tables_dir).select("film_id", "title", "score"), out)
    return read_delimited(spark, out, "film_id bigint, title string, score bigint")


DELIMITED_ROUNDTRIP_SQL = "SELECT film_id, title, score FROM films"


# ---------------------------------------------------------------- overview search

def build_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positional term table of film overviews."""
    return search.build_postings(_films(spark, tables_dir), "film_id", "overview")


def count_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of films whose overview has the whole token 'fight'."""
    return search.count_matching(_films(spark, tables_dir), "film_id", "overview", "fight")


def search_near(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films whose overview has 'love' and 'story' within five tokens, in either order."""
    return search.search_near(_films(spark, tables_dir), "film_id", "overview", "love", "story", 5)


def search_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty films whose overviews are most relevant to 'love', 'story' and 'fight'."""
    return search.search_ranked(_films(spark, tables_dir), "film_id", "title", "overview", ("love", "story", "fight"), 20)


# DuckDB spells the token rule with its own regex syntax: runs of ASCII letters/digits or
# of non-ASCII characters, after folding only ASCII capitals.
_TOKENS_SQL = ("regexp_extract_all(translate(overview, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', "
               "'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\\x{80}-\\x{10FFFF}]+')")

def overview_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the search index ``overview_index`` and list its terms with their films and tokens."""
    terms = search_index.build_index(_films(spark, tables_dir), "film_id", "overview", "overview_index")
    return terms.withColumnRenamed("n_docs", "n_films")


BUILD_POSTINGS_SQL = f"""
WITH t AS (SELECT film_id, {_TOKENS_SQL} AS toks FROM films WHERE overview IS NOT NULL)
SELECT film_id, toks[i] AS term, CAST(i - 1 AS INTEGER) AS pos
FROM t, range(1, len(toks) + 1) r(i)
"""

COUNT_MATCHING_SQL = f"""
SELECT COUNT(DISTINCT film_id) AS n_films FROM films
WHERE overview IS NOT NULL AND list_contains({_TOKENS_SQL}, 'fight')
"""

OVERVIEW_SEARCH_INDEX_SQL = f"""
WITH p AS ({BUILD_POSTINGS_SQL})
SELECT term, COUNT(DISTINCT film_id) AS n_films, COUNT(*) AS n_tokens FROM p GROUP BY term
"""

SEARCH_NEAR_SQL = f"""
WITH p AS ({BUILD_POSTINGS_SQL})
SELECT DISTINCT a.film_id FROM p a JOIN p b ON a.film_id = b.film_id
WHERE a.term = 'love' AND b.term = 'story' AND abs(a.pos - b.pos) BETWEEN 1 AND 6
"""

SEARCH_RANKED_SQL = f"""
WITH t AS (SELECT film_id, title, {_TOKENS_SQL} AS toks FROM films WHERE overview IS NOT NULL),
c AS (SELECT COUNT(*) AS n, AVG(len(toks)) AS a FROM t),
f AS (SELECT film_id, title, len(toks) AS l, term, len(list_filter(toks, lambda x: x = term)) AS f
      FROM t, (VALUES ('love'), ('story'), ('fight')) q(term)),
d AS (SELECT term, COUNT(*) AS d FROM f WHERE f > 0 GROUP BY term),
s AS (SELECT film_id, title,
        SUM(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / a))) AS score
      FROM f JOIN d USING (term), c WHERE f > 0 GROUP BY film_id, title)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY round(score, 9) DESC, film_id) AS INTEGER) AS rank, film_id, title, score
FROM s ORDER BY rank LIMIT 20
"""
