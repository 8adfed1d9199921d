"""Independent SQL statements of what the jobs compute, for DuckDB.

They restate each result in the plainest form (a window over a whole
stratum, a join per effect), over views named after the input tables:
``ratings``, ``movies``, ``rating_lines``, ``catalog_updates`` and
``score_requests``.  Tests run them next to the Spark jobs and compare.
"""

from __future__ import annotations

# Shared steps: clean ratings, interactions, the two hold-outs with
# cold-start repair and pruning, then the final split of every row.
SPLIT_CTES = r"""
validated AS (
  SELECT user_id, movie_id, rating, ts, min(received_at) AS received_at,
         CASE WHEN movie_id IS NULL THEN 'null_movie'
              WHEN rating IS NULL OR isnan(rating) THEN 'null_rating'
              WHEN rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'bad_rating'
              WHEN ts IS NULL THEN 'null_ts'
              WHEN ts < 788918400 OR ts >= 1293840000 THEN 'bad_ts' END AS reason
  FROM ratings GROUP BY user_id, movie_id, rating, ts
),
interactions AS (
  SELECT concat_ws(':', CAST(v.user_id AS VARCHAR), CAST(v.movie_id AS VARCHAR),
                   CAST(CAST(v.rating * 2 AS BIGINT) AS VARCHAR), CAST(v.ts AS VARCHAR)) AS row_key,
         v.user_id, v.movie_id, v.rating, v.ts,
         CAST(year(DATE '1970-01-01' + CAST(floor(v.ts / 86400) AS INTEGER)) AS INTEGER) AS year,
         m.title, m.genres
  FROM validated v LEFT JOIN movies m ON v.movie_id = m.movie_id
  WHERE v.reason IS NULL
),
b1 AS (
  SELECT list_sort(list_distinct([min(rating), quantile_cont(rating, 0.25), quantile_cont(rating, 0.5),
                                  quantile_cont(rating, 0.75), max(rating)])) AS brk FROM interactions
),
s1 AS (
  SELECT i.*, len(list_filter(b1.brk[2:], lambda x: x < i.rating)) + 1 AS stratum_1
  FROM interactions i, b1
),
h1 AS (
  SELECT *, row_number() OVER (PARTITION BY stratum_1 ORDER BY md5('1:' || row_key), row_key) AS rn,
         count(*) OVER (PARTITION BY stratum_1) AS cnt
  FROM s1
),
f1 AS (SELECT * EXCLUDE (rn, cnt), rn <= (cnt + 9) // 10 AS held_1 FROM h1),
r1u AS (SELECT DISTINCT user_id FROM f1 WHERE NOT held_1),
r1m AS (SELECT DISTINCT movie_id FROM f1 WHERE NOT held_1),
e1 AS (
  SELECT f1.*, held_1 AND user_id IN (SELECT user_id FROM r1u)
                      AND movie_id IN (SELECT movie_id FROM r1m) AS eligible_1
  FROM f1
),
dev AS (SELECT * FROM e1 WHERE NOT eligible_1),
b2 AS (
  SELECT list_sort(list_distinct([min(rating), quantile_cont(rating, 0.25), quantile_cont(rating, 0.5),
                                  quantile_cont(rating, 0.75), max(rating)])) AS brk FROM dev
),
h2 AS (
  SELECT d.*, row_number() OVER (PARTITION BY st ORDER BY md5('2:' || row_key), row_key) AS rn,
         count(*) OVER (PARTITION BY st) AS cnt
  FROM (SELECT dev.*, len(list_filter(b2.brk[2:], lambda x: x < dev.rating)) + 1 AS st FROM dev, b2) d
),
f2 AS (SELECT * EXCLUDE (rn, cnt, st), rn <= (cnt + 9) // 10 AS held_2 FROM h2),
tu AS (SELECT DISTINCT user_id FROM f2 WHERE NOT held_2),
tm AS (SELECT DISTINCT movie_id FROM f2 WHERE NOT held_2),
split AS (
  SELECT row_key, user_id, movie_id, rating, ts, year, genres, stratum_1, held_1,
         held_1 AND NOT eligible_1 AS moved_back, held_2,
         CASE WHEN NOT held_2 THEN 'train'
              WHEN user_id IN (SELECT user_id FROM tu) AND movie_id IN (SELECT movie_id FROM tm) THEN 'test'
              ELSE 'dropped' END AS split
  FROM f2
  UNION ALL
  SELECT row_key, user_id, movie_id, rating, ts, year, genres, stratum_1, held_1,
         FALSE AS moved_back, FALSE AS held_2,
         CASE WHEN user_id IN (SELECT user_id FROM tu) AND movie_id IN (SELECT movie_id FROM tm)
              THEN 'validation' ELSE 'dropped' END AS split
  FROM e1 WHERE eligible_1
),
train AS (SELECT * FROM split WHERE split = 'train'),
test AS (SELECT * FROM split WHERE split = 'test'),
validation AS (SELECT * FROM split WHERE split = 'validation')
"""


def with_split(select: str) -> str:
    """Prefix ``select`` with the shared split steps."""
    return "WITH " + SPLIT_CTES + "\n" + select


VALIDATE_RATINGS_SQL = r"""
SELECT user_id, movie_id, rating, ts, min(received_at) AS received_at,
       reason IS NULL AS valid, reason
FROM (
  SELECT *, CASE WHEN movie_id IS NULL THEN 'null_movie'
                 WHEN rating IS NULL OR isnan(rating) THEN 'null_rating'
                 WHEN rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'bad_rating'
                 WHEN ts IS NULL THEN 'null_ts'
                 WHEN ts < 788918400 OR ts >= 1293840000 THEN 'bad_ts' END AS reason
  FROM ratings
) GROUP BY user_id, movie_id, rating, ts, reason
"""

BUILD_INTERACTIONS_SQL = with_split(
    "SELECT row_key, user_id, movie_id, rating, ts, year, title, genres FROM interactions"
)

THREE_WAY_SPLIT_SQL = with_split("SELECT row_key, user_id, movie_id, split FROM split")


# Fitted effects: the mean, the penalty sweep and its best value, plain and
# shrunk movie and user effects, genre and year effects as the models define
# them, and the genre-penalty sweep.
MODEL_CTES = SPLIT_CTES + r""",
mu AS (SELECT avg(rating) AS mu, count(*) AS n_train FROM train),
grid AS (SELECT i / 2.0 AS lam FROM range(0, 21) t(i)),
ms AS (SELECT movie_id, count(*) AS n, sum(rating - mu) AS s FROM train, mu GROUP BY movie_id, mu),
gml AS (SELECT g.lam, ms.movie_id, ms.s / (ms.n + g.lam) AS mL FROM ms, grid g),
gul AS (
  SELECT g.lam, t.user_id, sum(t.rating - mu.mu - gml.mL) / (count(*) + g.lam) AS uL
  FROM train t CROSS JOIN grid g CROSS JOIN mu
  JOIN gml ON gml.lam = g.lam AND gml.movie_id = t.movie_id
  GROUP BY g.lam, t.user_id
),
curve AS (
  SELECT g.lam,
         CASE WHEN count(*) FILTER (WHERE gml.mL IS NULL OR gul.uL IS NULL) > 0 THEN NULL
              ELSE sqrt(avg(pow(t.rating - (mu.mu + gml.mL + gul.uL), 2))) END AS rmse
  FROM grid g CROSS JOIN test t CROSS JOIN mu
  LEFT JOIN gml ON gml.lam = g.lam AND gml.movie_id = t.movie_id
  LEFT JOIN gul ON gul.lam = g.lam AND gul.user_id = t.user_id
  GROUP BY g.lam
),
best AS (SELECT coalesce((SELECT lam FROM curve WHERE rmse IS NOT NULL ORDER BY rmse, lam LIMIT 1), 0.0) AS lam),
me AS (
  SELECT t.movie_id, count(*) AS n, avg(t.rating - mu.mu) AS m0,
         sum(t.rating - mu.mu) / (count(*) + best.lam) AS mL
  FROM train t, mu, best GROUP BY t.movie_id, best.lam
),
ue AS (
  SELECT t.user_id, count(*) AS n, avg(t.rating - mu.mu - me.m0) AS u0,
         sum(t.rating - mu.mu - me.mL) / (count(*) + best.lam) AS uL
  FROM train t CROSS JOIN mu CROSS JOIN best JOIN me ON me.movie_id = t.movie_id
  GROUP BY t.user_id, best.lam
),
tt AS (
  SELECT t.*, me.m0, me.mL, ue.u0, ue.uL
  FROM train t LEFT JOIN me ON me.movie_id = t.movie_id LEFT JOIN ue ON ue.user_id = t.user_id
),
ge AS (SELECT genres, count(*) AS n, avg(rating - mu - m0 - u0) AS g FROM tt, mu GROUP BY genres),
ye AS (
  SELECT tt.year, count(*) AS n, avg(tt.rating - mu.mu - tt.m0 - tt.u0 - ge.g) AS t
  FROM tt CROSS JOIN mu JOIN ge ON ge.genres IS NOT DISTINCT FROM tt.genres GROUP BY tt.year
),
scored_test AS (
  SELECT s.row_key, s.user_id, s.movie_id, s.rating, s.year, s.genres,
         me.m0, me.mL, ue.u0, ue.uL, ge.g, ge.n AS n_g, ye.t
  FROM test s
  LEFT JOIN me ON me.movie_id = s.movie_id LEFT JOIN ue ON ue.user_id = s.user_id
  LEFT JOIN ge ON ge.genres IS NOT DISTINCT FROM s.genres LEFT JOIN ye ON ye.year = s.year
),
scored_validation AS (
  SELECT s.row_key, s.user_id, s.movie_id, s.rating, s.year, s.genres,
         mu.mu + me.mL + ue.uL + ge.g + ye.t AS prediction
  FROM validation s CROSS JOIN mu
  LEFT JOIN me ON me.movie_id = s.movie_id LEFT JOIN ue ON ue.user_id = s.user_id
  LEFT JOIN ge ON ge.genres IS NOT DISTINCT FROM s.genres LEFT JOIN ye ON ye.year = s.year
),
gcurve AS (
  SELECT g.lam AS lambda2,
         CASE WHEN count(*) FILTER (WHERE s.mL IS NULL OR s.uL IS NULL OR s.g IS NULL) > 0 THEN NULL
              ELSE sqrt(avg(pow(s.rating - (mu.mu + s.mL + s.uL + s.g / (s.n_g + g.lam)), 2))) END AS rmse
  FROM grid g CROSS JOIN scored_test s CROSS JOIN mu GROUP BY g.lam
),
gbest AS (SELECT coalesce((SELECT lambda2 FROM gcurve WHERE rmse IS NOT NULL ORDER BY rmse, lambda2 LIMIT 1), 0.0) AS lam)
"""


def with_models(select: str) -> str:
    """Prefix ``select`` with the split and model steps."""
    return "WITH " + MODEL_CTES + "\n" + select


def rmse_sql(pred: str, rows: str, extra: str = "") -> str:
    """rmse, n and n_null of ``pred`` against ``rating`` over ``rows``."""
    return (
        f"SELECT {extra}CASE WHEN count(*) FILTER (WHERE ({pred}) IS NULL) > 0 THEN NULL "
        f"ELSE sqrt(avg(pow(rating - ({pred}), 2))) END AS rmse, count(*) AS n, "
        f"count(*) FILTER (WHERE ({pred}) IS NULL) AS n_null FROM {rows}"
    )


def histogram_sql(values: str, bins: int = 30) -> str:
    """Equal-width histogram of column ``x`` of the relation ``values``."""
    return f"""
    , vals AS ({values}),
    st AS (SELECT min(x) AS lo, max(x) AS hi, count(x) AS c FROM vals),
    lay AS (SELECT CASE WHEN hi > lo THEN (hi - lo) / {bins - 1} ELSE 0.1 END AS w, lo, c FROM st),
    lay2 AS (SELECT w, w / 2 + floor((lo - w / 2) / w) * w AS o, c FROM lay),
    cnt AS (
      SELECT least({bins}, greatest(1, CAST(ceil(round((x - o) / w, 9)) AS INTEGER))) AS bin, count(*) AS n
      FROM vals, lay2 WHERE x IS NOT NULL GROUP BY 1
    )
    SELECT CAST(b.i AS INTEGER) AS bin, o + (b.i - 1) * w AS lower, o + b.i * w AS upper,
           coalesce(cnt.n, 0) AS n
    FROM range(1, {bins + 1}) b(i) CROSS JOIN lay2 LEFT JOIN cnt ON cnt.bin = b.i
    WHERE lay2.c > 0
    """


MODEL_MEAN_SQL = with_models(rmse_sql("mu", "test, mu GROUP BY mu", extra="mu, "))
MOVIE_EFFECTS_SQL = with_models("SELECT movie_id, n, m0, mL FROM me")
USER_EFFECTS_SQL = with_models("SELECT user_id, n, u0, uL FROM ue")
MODEL_MOVIE_SQL = with_models(rmse_sql("mu + m0", "scored_test, mu"))
MODEL_MOVIE_USER_SQL = with_models(rmse_sql("mu + m0 + u0", "scored_test, mu"))
TUNE_LAMBDA_SQL = with_models(
    "SELECT lam AS lambda, rmse, lam = (SELECT lam FROM best) AND rmse IS NOT NULL AS best FROM curve"
)
REGULARIZED_EFFECTS_SQL = with_models(
    "SELECT 'movie' AS kind, movie_id AS id, n, mL AS effect FROM me "
    "UNION ALL SELECT 'user', user_id, n, uL FROM ue"
)
MODEL_REGULARIZED_SQL = with_models(
    rmse_sql("mu + mL + uL", "scored_test, mu, best GROUP BY best.lam", extra="best.lam AS lambda, ")
)
MODEL_GENRE_SQL = with_models(
    "SELECT 'genre' AS kind, genres, n, g AS effect, CAST(NULL AS DOUBLE) AS rmse FROM ge UNION ALL "
    "SELECT 'score', NULL, count(*), NULL, CASE WHEN count(*) FILTER (WHERE mL IS NULL OR uL IS NULL OR g IS NULL) > 0 "
    "THEN NULL ELSE sqrt(avg(pow(rating - (mu + mL + uL + g), 2))) END FROM scored_test, mu"
)
TUNE_GENRE_LAMBDA_SQL = with_models(
    "SELECT lambda2, rmse, lambda2 = (SELECT lam FROM gbest) AND rmse IS NOT NULL AS best FROM gcurve"
)
MODEL_REGULARIZED_GENRE_SQL = with_models(
    rmse_sql(
        "mu + mL + uL + g / (n_g + gbest.lam)",
        "scored_test, mu, best, gbest GROUP BY best.lam, gbest.lam",
        extra="best.lam AS lambda, gbest.lam AS lambda2, ",
    )
)
MODEL_YEAR_SQL = with_models(
    "SELECT 'year' AS kind, year, n, t AS effect, CAST(NULL AS DOUBLE) AS rmse, CAST(NULL AS BIGINT) AS n_null FROM ye "
    "UNION ALL SELECT 'score', NULL, n, NULL, rmse, n_null FROM ("
    + rmse_sql("mu + mL + uL + g + t", "scored_test, mu")
    + ")"
)
MODEL_PREDICT_SQL = with_models("SELECT row_key, rating, mu + mL + uL + g + t AS prediction FROM scored_test, mu")
MODEL_FINAL_VALIDATION_SQL = with_models(rmse_sql("prediction", "scored_validation"))
FIT_FINAL_MODEL_SQL = with_models(
    "SELECT 'mean' AS kind, CAST(NULL AS VARCHAR) AS effect_key, n_train AS n, mu AS effect FROM mu "
    "UNION ALL SELECT 'movie', CAST(movie_id AS VARCHAR), n, mL FROM me "
    "UNION ALL SELECT 'user', CAST(user_id AS VARCHAR), n, uL FROM ue "
    "UNION ALL SELECT 'genre', genres, n, g FROM ge "
    "UNION ALL SELECT 'year', CAST(year AS VARCHAR), n, t FROM ye"
)
MODEL_COMPARISON_REPORT_SQL = with_models(
    """SELECT step, method, scored_split, rmse, round_even(rmse, 4) AS rmse_rounded FROM (
  SELECT 1 AS step, 'Mean' AS method, 'test' AS scored_split, (SELECT sqrt(avg(pow(rating - mu, 2))) FROM scored_test, mu) AS rmse
  UNION ALL SELECT 2, 'M', 'test', (SELECT sqrt(avg(pow(rating - (mu + m0), 2))) FROM scored_test, mu)
  UNION ALL SELECT 3, 'M+U', 'test', (SELECT sqrt(avg(pow(rating - (mu + m0 + u0), 2))) FROM scored_test, mu)
  UNION ALL SELECT 4, 'RM+U', 'test', (SELECT sqrt(avg(pow(rating - (mu + mL + uL), 2))) FROM scored_test, mu)
  UNION ALL SELECT 5, 'RM+U+G', 'test', (SELECT sqrt(avg(pow(rating - (mu + mL + uL + g), 2))) FROM scored_test, mu)
  UNION ALL SELECT 6, 'RM+U+RG', 'test', (SELECT sqrt(avg(pow(rating - (mu + mL + uL + g / (n_g + gbest.lam)), 2))) FROM scored_test, mu, gbest)
  UNION ALL SELECT 7, 'RM+U+G+T', 'test', (SELECT CASE WHEN count(*) FILTER (WHERE t IS NULL OR g IS NULL) > 0 THEN NULL ELSE sqrt(avg(pow(rating - (mu + mL + uL + g + t), 2))) END FROM scored_test, mu)
  UNION ALL SELECT 8, 'Final', 'validation', (SELECT CASE WHEN count(*) FILTER (WHERE prediction IS NULL) > 0 THEN NULL ELSE sqrt(avg(pow(rating - prediction, 2))) END FROM scored_validation)
)"""
)
FINAL_MODEL_SCORING_SQL = with_models(
    """SELECT r.request_id, r.user_id, r.movie_id,
       mu.mu + coalesce(me.mL, 0) + coalesce(ue.uL, 0) + coalesce(ge.g, 0) + coalesce(ye.t, 0) AS prediction,
       me.mL IS NULL OR ue.uL IS NULL AS cold
FROM score_requests r CROSS JOIN mu
LEFT JOIN movies c ON c.movie_id = r.movie_id
LEFT JOIN me ON me.movie_id = r.movie_id LEFT JOIN ue ON ue.user_id = r.user_id
LEFT JOIN ge ON ge.genres IS NOT DISTINCT FROM c.genres
LEFT JOIN ye ON ye.year = year(r.requested_at)"""
)
RMSE_BY_USER_ACTIVITY_SQL = with_models(
    """SELECT CAST(floor(log2(ue.n)) AS INTEGER) AS bucket, count(*) AS n_rows,
       CASE WHEN count(*) FILTER (WHERE prediction IS NULL) > 0 THEN NULL
            ELSE sqrt(avg(pow(rating - prediction, 2))) END AS rmse,
       count(*) FILTER (WHERE prediction IS NULL) AS n_null
FROM scored_validation v LEFT JOIN ue ON ue.user_id = v.user_id GROUP BY 1"""
)
RMSE_BY_GENRE_SQL = with_models(
    """SELECT genres, count(*) AS n_rows,
       CASE WHEN count(*) FILTER (WHERE prediction IS NULL) > 0 THEN NULL
            ELSE sqrt(avg(pow(rating - prediction, 2))) END AS rmse,
       count(*) FILTER (WHERE prediction IS NULL) AS n_null
FROM scored_validation GROUP BY genres"""
)
RMSE_BY_YEAR_SQL = with_models(
    """SELECT year, count(*) AS n_rows,
       CASE WHEN count(*) FILTER (WHERE prediction IS NULL) > 0 THEN NULL
            ELSE sqrt(avg(pow(rating - prediction, 2))) END AS rmse,
       count(*) FILTER (WHERE prediction IS NULL) AS n_null
FROM scored_validation GROUP BY year"""
)
MODEL_POPULARITY_SQL = with_models(
    """, pb AS (SELECT movie_id, CAST(floor(log2(n)) AS INTEGER) AS bucket FROM me),
pe AS (
  SELECT pb.bucket, count(*) AS n, sum(tt.rating - mu.mu - tt.mL - tt.uL) / (count(*) + best.lam) AS effect
  FROM tt CROSS JOIN mu CROSS JOIN best JOIN pb ON pb.movie_id = tt.movie_id GROUP BY pb.bucket, best.lam
)
SELECT 'bucket' AS kind, bucket, n, effect, CAST(NULL AS DOUBLE) AS rmse, CAST(NULL AS BIGINT) AS n_null FROM pe
UNION ALL SELECT 'score', NULL, n, NULL, rmse, n_null FROM ("""
    + rmse_sql(
        "mu + mL + uL + coalesce(pe.effect, 0)",
        "scored_test s CROSS JOIN mu LEFT JOIN pb ON pb.movie_id = s.movie_id LEFT JOIN pe ON pe.bucket = pb.bucket",
    )
    + ")"
)


PROFILE_RATING_DISTRIBUTION_SQL = with_split(
    "SELECT rating, count(*) AS n, (SELECT avg(rating) FROM train) AS mean_rating FROM train GROUP BY rating"
)
GLOBAL_MEAN_RATING_SQL = with_split("SELECT avg(rating) AS mean_rating, count(*) AS n FROM train")
MEAN_OF_USER_MEANS_SQL = with_split(
    "SELECT avg(m) AS user_mean, (SELECT avg(rating) FROM train) AS row_mean, count(*) AS n_users "
    "FROM (SELECT user_id, avg(rating) AS m FROM train GROUP BY user_id)"
)
MEDIAN_RATINGS_PER_USER_AND_MOVIE_SQL = with_split(
    "SELECT (SELECT median(c) FROM (SELECT count(*) AS c FROM train GROUP BY user_id)) AS median_per_user, "
    "(SELECT median(c) FROM (SELECT count(*) AS c FROM train GROUP BY movie_id)) AS median_per_movie"
)


def _activity_sql(key: str) -> str:
    return with_split(
        f"SELECT {key}, n, log10(n) AS log10_n, row_number() OVER (ORDER BY n DESC, {key}) AS rank, "
        f"median(n) OVER () AS median_n FROM (SELECT {key}, count(*) AS n FROM train GROUP BY {key})"
    )


PROFILE_USER_ACTIVITY_SQL = _activity_sql("user_id")
PROFILE_MOVIE_POPULARITY_SQL = _activity_sql("movie_id")
PROFILE_GENRE_RANKING_SQL = with_split(
    "SELECT genres, avg, n, row_number() OVER (ORDER BY round(avg, 9) DESC, genres ASC NULLS LAST) AS rank "
    "FROM (SELECT genres, avg(rating) AS avg, count(*) AS n FROM train GROUP BY genres)"
)
PROFILE_GENRE_EXTREMES_SQL = with_split(
    """, gc AS (SELECT genres, count(*) AS n FROM train GROUP BY genres)
SELECT * FROM (
  SELECT 'most' AS which, CAST(row_number() OVER (ORDER BY n DESC, genres ASC NULLS LAST) AS INTEGER) AS rank, genres, n FROM gc
  UNION ALL
  SELECT 'least', CAST(row_number() OVER (ORDER BY n ASC, genres ASC NULLS LAST) AS INTEGER), genres, n FROM gc
) WHERE rank <= 10"""
)
GENRE_MEANS_TABLE_SIZE_FILTER_SQL = with_split(
    "SELECT genres, avg, n FROM (SELECT genres, avg(rating) AS avg, count(*) AS n, count(*) OVER () AS k "
    "FROM train GROUP BY genres) WHERE k >= 100"
)
PROFILE_USER_MEAN_HISTOGRAM_SQL = "WITH " + SPLIT_CTES + histogram_sql(
    "SELECT avg(rating) AS x FROM train GROUP BY user_id"
)
PROFILE_ACTIVE_USER_HISTOGRAM_SQL = "WITH " + SPLIT_CTES + histogram_sql(
    "SELECT avg(rating) AS x FROM train GROUP BY user_id HAVING count(*) >= 100"
)
PROFILE_GENRE_MEAN_HISTOGRAM_SQL = "WITH " + SPLIT_CTES + histogram_sql(
    "SELECT avg(rating) AS x FROM train GROUP BY genres HAVING count(*) >= 100"
)
PROFILE_YEAR_MEAN_HISTOGRAM_SQL = "WITH " + SPLIT_CTES + histogram_sql(
    "SELECT avg(rating) AS x FROM train GROUP BY year"
)
PROFILE_MOVIE_EFFECT_HISTOGRAM_SQL = "WITH " + SPLIT_CTES + histogram_sql(
    "SELECT avg(rating - (SELECT avg(rating) FROM train)) AS x FROM train GROUP BY movie_id"
)
PROFILE_CONSTANT_RATERS_SQL = with_split(
    "SELECT user_id, min(rating) AS rating, count(*) AS n FROM train GROUP BY user_id HAVING min(rating) = max(rating)"
)
PROFILE_BEST_WORST_MOVIES_SQL = with_split(
    """, ma AS (SELECT movie_id, avg(rating) AS avg, count(*) AS n FROM train GROUP BY movie_id),
ranked AS (
  SELECT 'best' AS which, CAST(row_number() OVER (ORDER BY round(avg, 9) DESC, n DESC, movie_id) AS INTEGER) AS rank, * FROM ma
  UNION ALL
  SELECT 'worst', CAST(row_number() OVER (ORDER BY round(avg, 9) ASC, n DESC, movie_id) AS INTEGER), * FROM ma
)
SELECT which, rank, r.movie_id, m.title, avg, n FROM ranked r LEFT JOIN movies m ON m.movie_id = r.movie_id WHERE rank <= 10"""
)
PROFILE_DATASET_SUMMARY_SQL = with_split(
    """, v AS (SELECT * FROM validated WHERE reason IS NULL)
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM v)) AS n_pairs,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM v)) / (count(DISTINCT user_id) * count(DISTINCT movie_id)) AS density,
       avg(rating) AS mean_rating,
       count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM movies)) AS n_uncatalogued
FROM v"""
)
PROFILE_WHOLE_VS_HALF_SQL = with_split(
    """, v AS (SELECT * FROM validated WHERE reason IS NULL)
SELECT 'whole' AS kind, count(*) FILTER (WHERE rating = floor(rating)) AS n,
       count(*) FILTER (WHERE rating = floor(rating)) / count(*) AS share FROM v
UNION ALL
SELECT 'half', count(*) FILTER (WHERE rating <> floor(rating)), count(*) FILTER (WHERE rating <> floor(rating)) / count(*) FROM v"""
)
GENRE_MULTI_HOT_SQL = (
    "SELECT DISTINCT movie_id, g AS genre FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS g FROM movies) "
    "WHERE g <> ''"
)
SPLIT_STRATIFIED_SQL = with_split("SELECT row_key, stratum_1 AS stratum, held_1 AS held_out FROM split")
SPLIT_COLD_START_REPAIR_SQL = with_split(
    "SELECT row_key, CASE WHEN held_1 AND NOT moved_back THEN 'validation' ELSE 'development' END AS side FROM split"
)
SPLIT_COLD_START_PRUNE_SQL = with_split(
    "SELECT row_key, split AS side FROM split WHERE NOT held_1 OR moved_back"
)
COLD_START_REPORT_SQL = with_split(
    """SELECT * FROM (VALUES ('all'), ('holdout_1'), ('moved_back'), ('development'), ('holdout_2'), ('train'),
                         ('test'), ('test_dropped'), ('validation'), ('validation_dropped')) s(stage)
CROSS JOIN LATERAL (SELECT CASE s.stage
  WHEN 'all' THEN (SELECT count(*) FROM split)
  WHEN 'holdout_1' THEN (SELECT count(*) FROM split WHERE held_1)
  WHEN 'moved_back' THEN (SELECT count(*) FROM split WHERE moved_back)
  WHEN 'development' THEN (SELECT count(*) FROM split WHERE NOT held_1 OR moved_back)
  WHEN 'holdout_2' THEN (SELECT count(*) FROM split WHERE held_2)
  WHEN 'train' THEN (SELECT count(*) FROM train)
  WHEN 'test' THEN (SELECT count(*) FROM test)
  WHEN 'test_dropped' THEN (SELECT count(*) FROM split WHERE held_2 AND split = 'dropped')
  WHEN 'validation' THEN (SELECT count(*) FROM validation)
  ELSE (SELECT count(*) FROM split WHERE held_1 AND NOT moved_back AND split = 'dropped') END AS n)"""
)
RERATING_SUMMARY_SQL = with_split(
    """SELECT user_id, movie_id, count(*) AS n_versions, min(ts) AS first_ts, max(ts) AS last_ts,
       arg_min(rating, (ts, rating)) AS first_rating, arg_max(rating, (ts, rating)) AS last_rating
FROM validated WHERE reason IS NULL GROUP BY user_id, movie_id HAVING count(*) >= 2"""
)
LATE_ARRIVAL_REPORT_SQL = with_split(
    """SELECT CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS year, count(*) AS n,
       count(*) FILTER (WHERE d > 86400000000) AS n_late, CAST(floor(max(d) / 1000000) AS BIGINT) AS max_delay_s,
       count(*) FILTER (WHERE d < 0) AS n_negative
FROM (SELECT ts, epoch_us(received_at) - ts * 1000000 AS d FROM validated WHERE reason IS NULL) GROUP BY 1"""
)
APPROX_TOP_MOVIES_SQL = with_split(
    """SELECT CAST(row_number() OVER (ORDER BY n_est DESC, movie_id) AS INTEGER) AS rank, movie_id, n_est
FROM (SELECT movie_id, count(*) AS n_est FROM validated WHERE reason IS NULL GROUP BY movie_id)
QUALIFY rank <= 10"""
)

# Raw drop lines: the same cleaning and checks, in DuckDB's regex dialect.
INGEST_RATING_DROPS_SQL = r"""
WITH c AS (
  SELECT *, string_split(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r+$', ''), '::') AS parts
  FROM rating_lines
),
f AS (
  SELECT *, len(parts) AS nf,
         [trim(p, ' ' || chr(9)) FOR p IN parts] AS fld
  FROM c
),
v AS (
  SELECT *,
    CASE WHEN regexp_full_match(fld[1], '[0-9]+') THEN TRY_CAST(fld[1] AS BIGINT) END AS u,
    CASE WHEN regexp_full_match(fld[2], '[0-9]+') THEN TRY_CAST(fld[2] AS BIGINT) END AS m,
    CASE WHEN regexp_full_match(fld[3], '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fld[3] AS DOUBLE) END AS r,
    CASE WHEN regexp_full_match(fld[4], '[0-9]+') THEN TRY_CAST(fld[4] AS BIGINT) END AS t
  FROM f
),
w AS (
  SELECT *, CASE WHEN nf = 1 AND fld[1] = '' THEN 'blank'
                 WHEN lower(fld[1]) = 'userid' THEN 'header'
                 WHEN nf <> 4 THEN 'fields'
                 WHEN u IS NULL OR u < 1 OR m IS NULL OR m < 1 OR t IS NULL
                      OR r IS NULL OR r NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'value' END AS reason
  FROM v
)
SELECT file_name, line_no, line, CASE WHEN reason IS NULL THEN 'ok' ELSE 'bad' END AS status, reason,
       CASE WHEN reason IS NULL THEN u END AS user_id, CASE WHEN reason IS NULL THEN m END AS movie_id,
       CASE WHEN reason IS NULL THEN r END AS rating, CASE WHEN reason IS NULL THEN t END AS ts
FROM w
"""
STREAM_INGEST_RATING_DROPS_SQL = (
    "SELECT DISTINCT file_name, line_no, user_id, movie_id, rating, ts FROM ("
    + INGEST_RATING_DROPS_SQL
    + ") WHERE status = 'ok'"
)
INGEST_CATALOG_UPDATES_SQL = r"""
WITH c AS (SELECT *, regexp_replace(line, '\r+$', '') AS l FROM catalog_updates),
p AS (
  SELECT *, CASE WHEN strpos(l, '::') = 0 THEN l ELSE l[1:strpos(l, '::') - 1] END AS f1,
         CASE WHEN strpos(l, '::') = 0 THEN NULL ELSE l[strpos(l, '::') + 2:] END AS rest
  FROM c
),
q AS (
  SELECT *, CASE WHEN rest IS NULL THEN '' WHEN strpos(rest, '::') = 0 THEN rest ELSE rest[1:strpos(rest, '::') - 1] END AS f2,
         CASE WHEN rest IS NULL OR strpos(rest, '::') = 0 THEN '' ELSE rest[strpos(rest, '::') + 2:] END AS f3
  FROM p
),
t AS (
  SELECT seq, received_at, trim(f1, ' ') AS id, trim(f2, ' ') AS title, trim(f3, ' ') AS genres FROM q
),
o AS (
  SELECT *, CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS mid FROM t
)
SELECT seq, received_at, CASE WHEN mid >= 1 AND title <> '' THEN 'ok' ELSE 'bad' END AS status,
       CASE WHEN mid >= 1 AND title <> '' THEN mid END AS movie_id,
       CASE WHEN mid >= 1 AND title <> '' THEN title END AS title,
       CASE WHEN mid >= 1 AND title <> '' THEN genres END AS genres
FROM o
"""
UPSERT_MOVIE_CATALOG_SQL = (
    "WITH u AS (SELECT * FROM (" + INGEST_CATALOG_UPDATES_SQL + ") WHERE status = 'ok'), "
    "l AS (SELECT movie_id, arg_max(title, seq) AS title, arg_max(genres, seq) AS genres, max(seq) AS last_seq "
    "FROM u GROUP BY movie_id) "
    "SELECT coalesce(m.movie_id, l.movie_id) AS movie_id, "
    "CASE WHEN l.last_seq IS NULL THEN m.title ELSE l.title END AS title, "
    "CASE WHEN l.last_seq IS NULL THEN m.genres ELSE l.genres END AS genres, l.last_seq "
    "FROM movies m FULL OUTER JOIN l ON l.movie_id = m.movie_id"
)
UPSERT_RATINGS_LATEST_SQL = with_split(
    """, d AS (""" + STREAM_INGEST_RATING_DROPS_SQL + """),
vs AS (SELECT user_id, movie_id, rating, ts FROM validated WHERE reason IS NULL
       UNION ALL SELECT user_id, movie_id, rating, ts FROM d)
SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating, max(ts) AS ts, min(ts) AS first_ts,
       count(DISTINCT (ts, rating)) AS n_versions
FROM vs GROUP BY user_id, movie_id"""
)
STREAM_RATING_DROPS_LATEST_SQL = UPSERT_RATINGS_LATEST_SQL
STREAM_DEDUPE_RATINGS_SQL = with_split("SELECT user_id, movie_id, rating, ts, received_at FROM validated")
STREAM_MOVIE_RUNNING_STATS_SQL = with_split(
    "SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating, max(ts) AS last_ts, max(received_at) AS last_received_at "
    "FROM validated WHERE reason IS NULL GROUP BY movie_id"
)
STREAM_DAILY_RATING_COUNTS_SQL = with_split(
    """SELECT day, count(*) FILTER (WHERE received_at <= CAST(day + 4 AS TIMESTAMP)) AS n_on_time,
       count(*) FILTER (WHERE received_at > CAST(day + 4 AS TIMESTAMP)) AS n_late
FROM (SELECT DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day, received_at FROM validated WHERE reason IS NULL)
GROUP BY day"""
)
STREAM_SCORE_REQUESTS_SQL = FINAL_MODEL_SCORING_SQL


# Query name -> statement, for every job whose result SQL can state exactly.
ORACLE_SQL: dict[str, str] = {
    name.lower()[: -len("_SQL")]: value
    for name, value in list(globals().items())
    if name.endswith("_SQL") and isinstance(value, str) and not name.startswith("_")
}
