"""Film catalogue, interaction snapshots and recommendation jobs, for every user at once.

Ratings and the action log are merged into snapshots by keyed aggregates;
users are folded into the film factor space from per-user moments of their
ratings; recommendations score each task's users against the size-checked,
broadcast film factor table and keep a local top-N, so users x films is never
shuffled.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import factors as fx
from ..operators import interactions as ix
from ..session import work_dir
from ..sources.sinks import write_csv, write_parquet
from ..sources.tables import read_table

RANK = 15
NO_GENRES = "(no genres listed)"
LISTS = {"likes": ("like", "unlike"), "watchlist": ("watch", "unwatch")}


def title_or_default(title: F.Column, movie_id: F.Column) -> F.Column:
    return F.coalesce(title, F.concat(F.lit("Movie "), movie_id.cast("string")))


def rating_stats(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))


def movie_rating_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of ratings and mean rating per rated film."""
    return rating_stats(read_table(spark, sf_dir, "ratings")).select("movie_id", "n_ratings", "mean_rating")


MOVIE_RATING_STATS_SQL = "SELECT movie_id, count(*)::BIGINT n_ratings, avg(rating) mean_rating FROM ratings GROUP BY movie_id"


def distinct_genres(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct pipe-separated genres with the number of films listing each, sorted."""
    m = read_table(spark, sf_dir, "movies")
    g = m.select("movie_id", F.explode(F.split("genres", r"\|")).alias("genre")).where((F.col("genre") != "") & (F.col("genre") != NO_GENRES))
    return g.groupBy("genre").agg(F.count_distinct("movie_id").alias("n_movies")).orderBy("genre")


DISTINCT_GENRES_SQL = f"""
SELECT genre, count(DISTINCT movie_id)::BIGINT n_movies FROM (SELECT movie_id, unnest(string_split(genres, '|')) genre FROM movies)
WHERE genre <> '' AND genre <> '{NO_GENRES}' GROUP BY genre ORDER BY genre
"""


def _with_stats(films: DataFrame, ratings: DataFrame) -> DataFrame:
    st = rating_stats(ratings)
    return films.join(st, "movie_id", "left").withColumn("mean_rating", F.coalesce("mean_rating", F.lit(0.0))).withColumn(
        "n_ratings", F.coalesce("n_ratings", F.lit(0)).cast("bigint")
    )


def search_titles(spark: SparkSession, sf_dir: str, query: str = "the", limit: int = 50) -> DataFrame:
    """Films whose title holds the query literally, case ignored; smallest ids first, with rating stats."""
    q = query.strip()
    m = read_table(spark, sf_dir, "movies")
    if len(q) < 2:
        m = m.limit(0)
    hits = m.where(F.instr(F.lower("title"), q.lower()) > 0).orderBy("movie_id").limit(limit)
    return _with_stats(hits, read_table(spark, sf_dir, "ratings")).select("movie_id", "title", "genres", "mean_rating", "n_ratings")


SEARCH_TITLES_SQL = """
WITH h AS (SELECT * FROM movies WHERE strpos(lower(title), 'the') > 0 ORDER BY movie_id LIMIT 50),
s AS (SELECT movie_id, count(*) n, avg(rating) m FROM ratings GROUP BY movie_id)
SELECT h.movie_id, title, genres, coalesce(m, 0.0) mean_rating, coalesce(n, 0)::BIGINT n_ratings FROM h LEFT JOIN s USING (movie_id)
"""


def browse_by_genre(spark: SparkSession, sf_dir: str, genre: str | None = None, limit: int = 18) -> DataFrame:
    """First films (smallest ids) whose genres hold the genre, case ignored, or of all films; with mean rating."""
    m = read_table(spark, sf_dir, "movies")
    if genre is not None and genre != "All":
        m = m.where(F.instr(F.lower("genres"), genre.lower()) > 0)
    hits = m.orderBy("movie_id").limit(limit)
    return _with_stats(hits, read_table(spark, sf_dir, "ratings")).select("movie_id", "title", "genres", "mean_rating")


BROWSE_BY_GENRE_SQL = """
WITH h AS (SELECT * FROM movies ORDER BY movie_id LIMIT 18),
s AS (SELECT movie_id, avg(rating) m FROM ratings GROUP BY movie_id)
SELECT h.movie_id, title, genres, coalesce(m, 0.0) mean_rating FROM h LEFT JOIN s USING (movie_id)
"""


def user_rating_history(spark: SparkSession, sf_dir: str, order: str = "recent") -> DataFrame:
    """Each user's ratings numbered in display order: newest first, or highest rated first."""
    r = read_table(spark, sf_dir, "ratings")
    if order == "recent":
        keys = [F.col("rated_at").desc(), F.col("movie_id")]
    elif order == "top":
        keys = [F.col("rating").desc(), F.col("rated_at").desc(), F.col("movie_id")]
    else:
        raise ValueError("order is recent or top")
    w = Window.partitionBy("user_id").orderBy(*keys)
    return r.select("user_id", F.row_number().over(w).cast("int").alias("position"), "movie_id", "rating", "rated_at")


USER_RATING_HISTORY_SQL = """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, movie_id)::INT AS position, movie_id, rating, rated_at
FROM ratings
"""


def resolve_titles(spark: SparkSession, sf_dir: str, titles: list[str] | None = None) -> DataFrame:
    """Each title text to the smallest film id with exactly that title, and whether the factor model knows it."""
    m = read_table(spark, sf_dir, "movies")
    first = m.groupBy("title").agg(F.min("movie_id").alias("movie_id"))
    wanted = m.select("title").distinct() if titles is None else spark.createDataFrame([(t,) for t in dict.fromkeys(titles)], "title string")
    known = read_table(spark, sf_dir, "movie_factors").select("movie_id", F.lit(True).alias("_k"))
    j = wanted.join(first, "title", "left").join(known, "movie_id", "left")
    return j.select("title", "movie_id", F.coalesce("_k", F.lit(False)).alias("known"))


RESOLVE_TITLES_SQL = """
WITH f AS (SELECT title, min(movie_id) movie_id FROM movies GROUP BY title)
SELECT f.title, f.movie_id, f.movie_id IN (SELECT movie_id FROM movie_factors) AS known FROM f
"""


def export_titled_ratings(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every rating with its film title and time, written as a headed CSV; returns the rows."""
    out_dir = out_dir or work_dir(spark, "export_titled_ratings")
    r = read_table(spark, sf_dir, "ratings")
    m = read_table(spark, sf_dir, "movies").select("movie_id", "title")
    rows = r.join(m, "movie_id", "left").select(
        "user_id", "movie_id", title_or_default(F.col("title"), F.col("movie_id")).alias("title"), "rating",
        ix.epoch_to_ntz("rated_at").alias("rated_at"),
    )
    write_csv(rows, f"{out_dir}/titled_ratings")
    return rows


EXPORT_TITLED_RATINGS_SQL = """
SELECT r.user_id, r.movie_id, coalesce(m.title, 'Movie ' || r.movie_id) title, r.rating, make_timestamp(r.rated_at * 1000000) rated_at
FROM ratings r LEFT JOIN movies m USING (movie_id)
"""


def changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The action log with retried copies dropped (copies share an action_id)."""
    return read_table(spark, sf_dir, "user_actions").dropDuplicates(["action_id"])


def ratings_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    old = read_table(spark, sf_dir, "ratings").select(
        "user_id", "movie_id", "rating", ix.epoch_to_ntz("rated_at").alias("created_at"), ix.epoch_to_ntz("rated_at").alias("updated_at")
    )
    valid_rate = (F.col("action") == "rate") & F.col("rating").between(0.5, 5.0)
    ch = changes(spark, sf_dir).where(valid_rate | (F.col("action") == "unrate"))
    return ix.upsert_ratings(old, ch)


def apply_rating_actions(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge logged rate/unrate actions into the ratings; the new snapshot is written to a fresh path."""
    out_dir = out_dir or work_dir(spark, "apply_rating_actions")
    return write_parquet(ratings_snapshot(spark, sf_dir), f"{out_dir}/ratings")


_CHANGES_SQL = "(SELECT DISTINCT ON (action_id) * FROM user_actions)"

_RATINGS_SNAPSHOT_SQL = f"""
WITH c AS (SELECT * FROM {_CHANGES_SQL} WHERE (action = 'rate' AND rating BETWEEN 0.5 AND 5.0) OR action = 'unrate'),
o AS (SELECT user_id, movie_id, rating, make_timestamp(rated_at * 1000000) ts FROM ratings),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY acted_at DESC, action_id DESC) rn FROM c),
last AS (SELECT user_id, movie_id, action, rating AS new_rating, acted_at FROM r WHERE rn = 1),
lu AS (SELECT user_id, movie_id, min(rn) lurn FROM r WHERE action = 'unrate' GROUP BY ALL),
fa AS (SELECT r.user_id, r.movie_id, arg_max(r.acted_at, r.rn) fa FROM r LEFT JOIN lu USING (user_id, movie_id)
       WHERE action = 'rate' AND (lurn IS NULL OR rn < lurn) GROUP BY ALL)
SELECT user_id, movie_id,
  CASE WHEN last.action IS NULL THEN o.rating ELSE new_rating END AS rating,
  CASE WHEN last.action IS NULL THEN o.ts WHEN lu.lurn IS NOT NULL THEN fa.fa ELSE coalesce(o.ts, fa.fa) END AS created_at,
  CASE WHEN last.action IS NULL THEN o.ts ELSE last.acted_at END AS updated_at
FROM o FULL JOIN last USING (user_id, movie_id) LEFT JOIN lu USING (user_id, movie_id) LEFT JOIN fa USING (user_id, movie_id)
WHERE last.action IS NULL OR last.action = 'rate'
"""

APPLY_RATING_ACTIONS_SQL = _RATINGS_SNAPSHOT_SQL

_LIST_SNAPSHOTS_SQL = f"""
WITH c AS (SELECT *, CASE WHEN action IN ('like', 'unlike') THEN 'likes' ELSE 'watchlist' END AS list, action IN ('like', 'watch') AS is_add
           FROM {_CHANGES_SQL} WHERE action IN ('like', 'unlike', 'watch', 'unwatch')),
r AS (SELECT *, row_number() OVER (PARTITION BY list, user_id, movie_id ORDER BY acted_at DESC, action_id DESC) rn FROM c),
lr AS (SELECT list, user_id, movie_id, min(rn) lrn FROM r WHERE NOT is_add GROUP BY ALL),
fa AS (SELECT r.list, r.user_id, r.movie_id, arg_max(acted_at, rn) added_at FROM r LEFT JOIN lr USING (list, user_id, movie_id)
       WHERE is_add AND (lrn IS NULL OR rn < lrn) GROUP BY ALL)
SELECT list, user_id, movie_id, added_at FROM r JOIN fa USING (list, user_id, movie_id) WHERE rn = 1 AND is_add
"""

APPLY_LIST_ACTIONS_SQL = _LIST_SNAPSHOTS_SQL


def list_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    ch = changes(spark, sf_dir)
    out = None
    for name, (add, remove) in LISTS.items():
        part = ch.where(F.col("action").isin(add, remove)).withColumn("list", F.lit(name))
        snap = ix.list_snapshot(part, ["list", "user_id", "movie_id"], F.col("action") == add)
        out = snap if out is None else out.unionByName(snap)
    return out


def apply_list_actions(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Likes and watchlist snapshots replayed from the action log, written as new tables."""
    out_dir = out_dir or work_dir(spark, "apply_list_actions")
    return write_parquet(list_snapshots(spark, sf_dir), f"{out_dir}/lists", partition_by=["list"]).select(
        "list", "user_id", "movie_id", "added_at"
    )


def user_list_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each user's liked films and watchlist with titles, the last added first."""
    newest = Window.partitionBy("list", "user_id").orderBy(F.desc("added_at"), "movie_id")
    films = read_table(spark, sf_dir, "movies").select("movie_id", "title")
    entries = list_snapshots(spark, sf_dir).withColumn("position", F.row_number().over(newest))
    return entries.join(films, "movie_id", "left").select(
        "list", "user_id", "position", "movie_id", title_or_default(F.col("title"), F.col("movie_id")).alias("title"), "added_at"
    )


USER_LIST_HISTORY_SQL = f"""
SELECT list, user_id, row_number() OVER (PARTITION BY list, user_id ORDER BY added_at DESC, movie_id)::INT AS position,
  movie_id, coalesce(title, 'Movie ' || movie_id) AS title, added_at
FROM ({_LIST_SNAPSHOTS_SQL}) LEFT JOIN movies USING (movie_id)
"""


def user_activity_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per user: ratings, likes and watchlist counts from the snapshots, and the mean rating (0 if none)."""
    rs = ratings_snapshot(spark, sf_dir)
    ls = list_snapshots(spark, sf_dir)
    users = read_table(spark, sf_dir, "ratings").select("user_id").unionByName(read_table(spark, sf_dir, "user_actions").select("user_id")).distinct()
    r = rs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rated"), F.avg("rating").alias("mean_rating"))
    lc = ls.groupBy("user_id").agg(
        F.count_if(F.col("list") == "likes").alias("n_liked"), F.count_if(F.col("list") == "watchlist").alias("n_watchlist")
    )
    j = users.join(r, "user_id", "left").join(lc, "user_id", "left")
    return j.select(
        "user_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rated", "n_liked", "n_watchlist")],
        F.coalesce("mean_rating", F.lit(0.0)).alias("mean_rating"),
    )


def activity_feed(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Each user's k newest ratings, likes and watchlist entries, titled."""
    rs = ratings_snapshot(spark, sf_dir).select(
        "user_id", F.lit("rating").alias("type"), "movie_id", F.col("rating").alias("value"), F.col("updated_at").alias("at")
    )
    ls = list_snapshots(spark, sf_dir).select(
        "user_id", F.when(F.col("list") == "likes", "like").otherwise("watchlist").alias("type"), "movie_id",
        F.lit(None).cast("double").alias("value"), F.col("added_at").alias("at"),
    )
    w = Window.partitionBy("user_id").orderBy(F.col("at").desc(), "type", "movie_id")
    top = rs.unionByName(ls).withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= k)
    m = read_table(spark, sf_dir, "movies").select("movie_id", "title")
    return top.join(m, "movie_id", "left").select(
        "user_id", "position", "type", "movie_id", title_or_default(F.col("title"), F.col("movie_id")).alias("title"), "value", "at"
    )


def audience_overlap(spark: SparkSession, sf_dir: str, anchors: list[int] | None = None) -> DataFrame:
    """For each anchor film and every other rated film: share of its raters who also rated the anchor.

    Anchor raters are joined to all ratings on user; counts are
    pre-aggregated per (anchor, target) before the final join, and the
    anchor list is small by construction (default the ten most rated films).
    """
    r = read_table(spark, sf_dir, "ratings").select("user_id", "movie_id")
    n_t = r.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_target"))
    if anchors is None:
        top = n_t.orderBy(F.col("n_target").desc(), "movie_id").limit(10).select(F.col("movie_id").alias("anchor"))
    else:
        top = spark.createDataFrame([(int(a),) for a in anchors], "anchor long")
    a_raters = r.join(F.broadcast(top), r["movie_id"] == top["anchor"]).select("anchor", "user_id")
    both = a_raters.join(r, "user_id").where(F.col("movie_id") != F.col("anchor"))
    cnt = both.groupBy("anchor", F.col("movie_id").alias("target")).agg(F.count(F.lit(1)).alias("n_both"))
    j = cnt.join(n_t.withColumnRenamed("movie_id", "target"), "target")
    return j.select("anchor", "target", F.col("n_target").cast("bigint"), F.col("n_both").cast("bigint"),
                    (F.col("n_both") / F.col("n_target")).alias("overlap"))


AUDIENCE_OVERLAP_SQL = """
WITH n AS (SELECT movie_id, count(*) n_target FROM ratings GROUP BY movie_id),
a AS (SELECT movie_id AS anchor FROM n ORDER BY n_target DESC, movie_id LIMIT 10),
ar AS (SELECT anchor, user_id FROM ratings JOIN a ON movie_id = anchor),
b AS (SELECT anchor, r.movie_id target, count(*) n_both FROM ar JOIN ratings r USING (user_id) WHERE r.movie_id <> anchor GROUP BY ALL)
SELECT anchor, target, n_target::BIGINT n_target, n_both::BIGINT n_both, n_both / n_target AS overlap FROM b JOIN n ON n.movie_id = target
"""


def item_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    f = read_table(spark, sf_dir, "movie_factors")
    return f.select("movie_id", F.transform("factors", lambda x: x.cast("double")).alias("v"), F.col("bias").cast("double").alias("b"))


def history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current valid ratings of films the factor model knows: ``user_id, movie_id, r, v, b``."""
    rs = ratings_snapshot(spark, sf_dir).where(F.col("rating").between(0.5, 5.0))
    return rs.join(item_factors(spark, sf_dir), "movie_id").select("user_id", "movie_id", F.col("rating").alias("r"), "v", "b")


def fold_in_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every user's latent vector and bias from their stored ratings against the fixed film factors."""
    r = read_table(spark, sf_dir, "ratings")
    h = r.join(item_factors(spark, sf_dir), "movie_id").select("user_id", F.col("rating").alias("r"), "v", "b")
    return fx.fold_in(fx.user_moments(h, RANK), RANK)


def _recommendations(spark: SparkSession, sf_dir: str, n: int = 18, weighted: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Top-n unseen films per user, the ratings they rest on, and each user's moments of these ratings."""
    items = item_factors(spark, sf_dir).cache()
    h = history(spark, sf_dir).cache()
    moments = fx.user_moments(h, RANK, weighted)
    users = fx.fold_in(moments, RANK)
    seen = h.groupBy("user_id").agg(F.collect_list("movie_id").alias("seen"))
    recs = fx.top_n(users.join(seen, "user_id"), items, RANK, n)
    return recs, h, moments


def recommend_for_users(spark: SparkSession, sf_dir: str, n: int = 18, out_dir: str | None = None) -> DataFrame:
    """Top-n unseen films per user with titles and rating statistics; written per user."""
    out_dir = out_dir or work_dir(spark, "recommend_for_users")
    recs, h, _ = _recommendations(spark, sf_dir, n)
    stats = h.groupBy("movie_id").agg(F.avg("r").alias("mean_rating"), F.count(F.lit(1)).alias("n_ratings"))
    m = read_table(spark, sf_dir, "movies").select("movie_id", "title")
    out = recs.join(m, "movie_id", "left").join(stats, "movie_id", "left").select(
        "user_id", "rank", "movie_id", "score", title_or_default(F.col("title"), F.col("movie_id")).alias("title"),
        F.coalesce("mean_rating", F.lit(0.0)).alias("mean_rating"), F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"),
    )
    return write_parquet(out, f"{out_dir}/recommendations")


def membership_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each recommended (user, film): liked, on the watchlist, and recommended."""
    recs, _, _ = _recommendations(spark, sf_dir)
    ls = list_snapshots(spark, sf_dir)
    flags = ls.groupBy("user_id", "movie_id").agg(
        F.max(F.col("list") == "likes").alias("liked"), F.max(F.col("list") == "watchlist").alias("on_watchlist")
    )
    j = recs.select("user_id", "movie_id").join(flags, ["user_id", "movie_id"], "left")
    return j.select("user_id", "movie_id", F.coalesce("liked", F.lit(False)).alias("liked"),
                    F.coalesce("on_watchlist", F.lit(False)).alias("on_watchlist"), F.lit(True).alias("recommended"))


def explain_recommendations(spark: SparkSession, sf_dir: str, k: int = 3, weighted: bool = True) -> DataFrame:
    """The k past ratings contributing most to each recommendation's score, with past film titles."""
    recs, h, moments = _recommendations(spark, sf_dir, weighted=weighted)
    # The user vectors and the inverses both read the moments; on disk they take no memory from the tasks.
    moments.persist(StorageLevel.DISK_ONLY)
    hh = h if weighted else h.withColumn("r", F.lit(1.0))
    tau = fx.TAU if weighted else fx.UNWEIGHTED_TAU
    inv = fx.inverse_systems(moments, RANK, fx.LAM, tau)
    past = hh.select("user_id", F.col("movie_id").alias("past_movie_id"), "r", "v")
    c = fx.contributions(recs.select("user_id", "movie_id"), inv, past, item_factors(spark, sf_dir), RANK, k)
    m = read_table(spark, sf_dir, "movies").select(F.col("movie_id").alias("past_movie_id"), F.col("title").alias("_t"))
    return c.join(m, "past_movie_id", "left").select(
        "user_id", "movie_id", "position", "past_movie_id", title_or_default(F.col("_t"), F.col("past_movie_id")).alias("past_title"),
        "contribution",
    )


def train_factors(ratings: DataFrame, rank: int = RANK, damping: float = 5.0, reg: float = 0.1, seed: int = 42) -> DataFrame:
    """Film biases (damped mean residuals about the global mean) and rank-``rank`` ALS factors of what remains.

    ``ratings``: ``user_id, movie_id, rating``. Returns ``movie_id, factors, bias, mu``.
    """
    mu = ratings.agg(F.avg("rating").alias("mu"))
    rb = ratings.crossJoin(F.broadcast(mu))
    bias = rb.groupBy("movie_id").agg((F.sum(F.col("rating") - F.col("mu")) / (F.count(F.lit(1)) + damping)).alias("bias"))
    resid = rb.join(bias, "movie_id").select(
        F.col("user_id").cast("int").alias("u"), F.col("movie_id").cast("int").alias("i"),
        (F.col("rating") - F.col("mu") - F.col("bias")).alias("y"),
    )
    als = ALS(rank=rank, maxIter=10, regParam=reg, userCol="u", itemCol="i", ratingCol="y", seed=seed,
              coldStartStrategy="drop", nonnegative=False)
    model = als.fit(resid)
    f = model.itemFactors.select(F.col("id").cast("long").alias("movie_id"), F.transform("features", lambda x: x.cast("double")).alias("factors"))
    return bias.join(f, "movie_id").crossJoin(F.broadcast(mu)).select("movie_id", "factors", F.col("bias").cast("double").alias("bias"), "mu")


def train_item_factors(spark: SparkSession, sf_dir: str, rank: int = RANK) -> DataFrame:
    """Rank-15 film factors and biases learned from all ratings, to replace the supplied factor table."""
    r = read_table(spark, sf_dir, "ratings").select("user_id", "movie_id", "rating")
    return train_factors(r, rank).select("movie_id", "factors", "bias")


USER_ACTIVITY_STATS_SQL = f"""
WITH rs AS ({_RATINGS_SNAPSHOT_SQL}), ls AS ({_LIST_SNAPSHOTS_SQL}),
u AS (SELECT user_id FROM ratings UNION SELECT user_id FROM user_actions),
r AS (SELECT user_id, count(*) n, avg(rating) m FROM rs GROUP BY user_id),
l AS (SELECT user_id, count(*) FILTER (WHERE list = 'likes') nl, count(*) FILTER (WHERE list = 'watchlist') nw FROM ls GROUP BY user_id)
SELECT user_id, coalesce(n, 0)::BIGINT n_rated, coalesce(nl, 0)::BIGINT n_liked, coalesce(nw, 0)::BIGINT n_watchlist,
  coalesce(m, 0.0) mean_rating
FROM u LEFT JOIN r USING (user_id) LEFT JOIN l USING (user_id)
"""

ACTIVITY_FEED_SQL = f"""
WITH rs AS ({_RATINGS_SNAPSHOT_SQL}), ls AS ({_LIST_SNAPSHOTS_SQL}),
a AS (SELECT user_id, 'rating' AS type, movie_id, rating AS value, updated_at AS "at" FROM rs
      UNION ALL SELECT user_id, CASE WHEN list = 'likes' THEN 'like' ELSE 'watchlist' END, movie_id, NULL, added_at FROM ls),
t AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "at" DESC, type, movie_id)::INT AS position FROM a)
SELECT user_id, position, type, t.movie_id, coalesce(m.title, 'Movie ' || t.movie_id) AS title, value, "at"
FROM t LEFT JOIN movies m USING (movie_id) WHERE position <= 10
"""

def enrich_from_cache(films: DataFrame, cache: DataFrame) -> DataFrame:
    """Attach cached poster and description to films; flag films lacking either, with the title to search for.

    ``films``: ``movie_id, title``; ``cache``: ``movie_id, poster, description``.
    The search title is the title up to its first ``(``, trimmed.
    """
    j = films.join(cache.select("movie_id", "poster", "description"), "movie_id", "left")
    search = F.trim(F.substring_index(F.col("title"), "(", 1))
    lacking = F.col("poster").isNull() | (F.trim("poster") == "") | F.col("description").isNull() | (F.trim("description") == "")
    return j.select("movie_id", "title", "poster", "description", lacking.alias("missing"), F.when(lacking, search).alias("search_title"))


def films_missing_metadata(spark: SparkSession, sf_dir: str, cache: DataFrame | None = None) -> DataFrame:
    """Every catalogue film with its cached poster and description; films lacking either get a search title."""
    if cache is None:
        cache = spark.createDataFrame([], "movie_id long, poster string, description string")
    return enrich_from_cache(read_table(spark, sf_dir, "movies").select("movie_id", "title"), cache)


FILMS_MISSING_METADATA_SQL = """
SELECT movie_id, title, NULL::VARCHAR AS poster, NULL::VARCHAR AS description, true AS missing,
  trim(split_part(title, '(', 1)) AS search_title FROM movies
"""

WITH_SQL = [
    "films_missing_metadata", "apply_rating_actions", "apply_list_actions", "user_activity_stats", "activity_feed",
    "movie_rating_stats", "distinct_genres", "search_titles", "browse_by_genre", "user_rating_history", "resolve_titles",
    "export_titled_ratings", "audience_overlap", "user_list_history",
]
