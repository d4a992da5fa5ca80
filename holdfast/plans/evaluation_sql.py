"""DuckDB SQL queries for model evaluation on the score log."""

from holdfast.plans.common_sql import age_group, auc_by
from holdfast.sources.tables import COHORT_FEATURES

_SCORED_CTE = (
    "scored AS (SELECT * FROM score_log WHERE actual IS NOT NULL AND NOT isnan(score))"
)
_PREDICTED_CTE = "decided AS (SELECT * FROM score_log WHERE actual IS NOT NULL AND predicted IS NOT NULL)"

EXACT_AUC = f"WITH {_SCORED_CTE} {auc_by('scored', 'model_id')}"

MODEL_RANKING = f"""
WITH {_SCORED_CTE}, complete AS (SELECT * FROM scored WHERE predicted IS NOT NULL),
measured AS (
    SELECT model_id, model_name, coalesce(used, 0) AS row_count, accuracy, auc
    FROM model_registry
    LEFT JOIN (SELECT model_id, count(*) AS used, avg(CAST(actual = predicted AS DOUBLE)) AS accuracy
               FROM complete GROUP BY ALL) USING (model_id)
    LEFT JOIN ({auc_by("complete", "model_id")}) USING (model_id))
SELECT *, CAST(row_number() OVER (ORDER BY auc DESC NULLS LAST, model_id) AS INTEGER) AS model_rank,
       model_rank = 1 AND auc IS NOT NULL AS is_best
FROM measured"""

SEGMENT_AUC = f"""
WITH {_SCORED_CTE},
aged AS (
    SELECT * FROM scored
    LEFT JOIN (SELECT customer_id, max(age) AS age FROM customer_demographics GROUP BY ALL) USING (customer_id)),
segmented AS (
    SELECT model_id, 'month' AS dimension, strftime(scored_at, '%Y-%m') AS segment, score, actual FROM aged
    UNION ALL
    SELECT model_id, 'age_group', {age_group("age", "'Missing'")}, score, actual FROM aged)
SELECT model_id, dimension, segment, positives + negatives AS row_count, positives, auc
FROM ({auc_by("segmented", "model_id, dimension, segment")})"""

CONFUSION_CELLS = f"""
WITH {_PREDICTED_CTE}, classes(code, title) AS (VALUES (0, 'No Churn'), (1, 'Churn'))
SELECT model_id, truth.title AS actual_class, verdict.title AS predicted_class,
       count(*) FILTER (actual = truth.code AND predicted = verdict.code) AS row_count
FROM decided, classes AS truth, classes AS verdict GROUP BY ALL"""

CLASS_REPORTS = f"""
WITH {_PREDICTED_CTE},
counted AS (
    SELECT model_id, code, count(*) FILTER (actual = code) AS support, count(*) FILTER (predicted = code) AS flagged,
           count(*) FILTER (actual = code AND predicted = code) AS hits
    FROM decided JOIN (VALUES (0), (1)) AS classes(code) ON code IN (actual, predicted) GROUP BY ALL),
per_class AS (
    SELECT *, coalesce(hits / nullif(flagged, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
    FROM counted),
report AS (
    SELECT model_id, CAST(code AS VARCHAR) AS report_line, p, r, f1, support FROM per_class
    UNION ALL SELECT model_id, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)
              FROM per_class GROUP BY model_id
    UNION ALL SELECT model_id, 'macro avg', avg(p), avg(r), avg(f1), sum(support) FROM per_class GROUP BY model_id
    UNION ALL SELECT model_id, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
                     sum(f1 * support) / sum(support), sum(support) FROM per_class GROUP BY model_id)
SELECT model_id, report_line, replace(model_name, ' ', '_') AS model_slug, p AS precision_value, r AS recall_value, f1,
       CAST(support AS BIGINT) AS support
FROM report JOIN model_registry USING (model_id)"""

ROC_POINTS = f"""
WITH {_SCORED_CTE},
steps AS (
    SELECT model_id, score, count(*) FILTER (actual = 0) AS right_step, count(*) FILTER (actual = 1) AS up_step
    FROM scored GROUP BY ALL),
kept AS (
    SELECT model_id, score AS threshold, CAST(sum(right_step) OVER along AS BIGINT) AS false_positives,
           CAST(sum(up_step) OVER along AS BIGINT) AS true_positives
    FROM steps WINDOW along AS (PARTITION BY model_id ORDER BY score DESC)
    QUALIFY lag(score) OVER along IS NULL OR lead(score) OVER along IS NULL
         OR lead(right_step) OVER along <> right_step OR lead(up_step) OVER along <> up_step),
points AS (SELECT * FROM kept UNION ALL SELECT DISTINCT model_id, NULL, 0, 0 FROM steps)
SELECT model_id, row_number() OVER (PARTITION BY model_id ORDER BY threshold DESC NULLS FIRST) - 1 AS point_no,
       threshold, false_positives, true_positives,
       false_positives / nullif(max(false_positives) OVER (PARTITION BY model_id), 0) AS fpr,
       true_positives / nullif(max(true_positives) OVER (PARTITION BY model_id), 0) AS tpr
FROM points"""

_BIN_LAYOUT_CTES = f"""{_SCORED_CTE},
spread AS (
    SELECT model_id, actual, count(*) AS n, min(score) AS lo, max(score) AS hi, stddev_samp(score) AS deviation,
           quantile_cont(score, 0.75) - quantile_cont(score, 0.25) AS iqr
    FROM scored GROUP BY ALL),
layout AS (
    SELECT *, least((hi - lo) / (log2(n) + 1), greatest(2 * iqr * n ** (-1 / 3), (hi - lo) / (2 * sqrt(n)))) AS w,
           CASE WHEN hi = lo THEN 1 ELSE CAST(ceil((hi - lo) / w - 1e-9) AS INTEGER) END AS k, (hi - lo) / k AS width
    FROM spread)"""

SCORE_HISTOGRAMS = f"""
WITH {_BIN_LAYOUT_CTES},
bins AS (
    SELECT model_id, actual, CAST(i AS INTEGER) AS bin_no, i = k - 1 AS is_last,
           CASE WHEN hi = lo THEN lo - 0.5 ELSE lo + i * width END AS lower_edge,
           CASE WHEN hi = lo THEN lo + 0.5 WHEN is_last THEN hi ELSE lo + (i + 1) * width END AS upper_edge
    FROM (SELECT *, unnest(range(k)) AS i FROM layout))
SELECT bins.model_id, bins.actual, bin_no, lower_edge, upper_edge,
       count(*) FILTER (score >= lower_edge AND (score < upper_edge OR is_last)) AS row_count
FROM bins JOIN scored USING (model_id, actual) GROUP BY ALL"""

SCORE_DENSITIES = f"""
WITH {_BIN_LAYOUT_CTES},
points AS (
    SELECT model_id, actual, CAST(i AS INTEGER) AS point_no, lo + i * (hi - lo) / 199 AS x, n, width,
           deviation * n ** (-1 / 5) AS h
    FROM (SELECT *, unnest(range(200)) AS i FROM layout WHERE lo < hi))
SELECT model_id, actual, point_no, x, avg(exp(-0.5 * pow((x - score) / h, 2)) / (h * sqrt(2 * pi()))) AS density,
       density * n * width AS scaled_density
FROM points JOIN scored USING (model_id, actual) GROUP BY model_id, actual, point_no, x, n, width"""

THRESHOLD_MEASURES = f"""
WITH {_SCORED_CTE}
SELECT model_id, CAST(cut AS INTEGER) AS cut_percent,
       count(*) FILTER (score > cut / 100 AND actual = 1) AS true_positives,
       count(*) FILTER (score > cut / 100 AND actual = 0) AS false_positives,
       count(*) FILTER (score <= cut / 100 AND actual = 1) AS false_negatives,
       count(*) FILTER (score <= cut / 100 AND actual = 0) AS true_negatives,
       coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS precision_value,
       coalesce(true_positives / nullif(true_positives + false_negatives, 0), 0) AS recall_value,
       coalesce(2 * precision_value * recall_value / nullif(precision_value + recall_value, 0), 0) AS f1
FROM (SELECT *, unnest(range(101)) AS cut FROM scored) GROUP BY model_id, cut"""

DECILE_LIFT = f"""
WITH {_SCORED_CTE},
placed AS (
    SELECT *, avg(actual) OVER model AS overall_rate, sum(actual) OVER model AS all_churners,
           1 + 10 * (rank() OVER (PARTITION BY model_id ORDER BY score DESC) - 1) // count(*) OVER model AS tenth
    FROM scored WINDOW model AS (PARTITION BY model_id))
SELECT model_id, CAST(tenth AS INTEGER) AS decile, count(*) AS row_count, count(*) FILTER (actual = 1) AS churners,
       avg(actual) AS churn_rate, avg(score) AS mean_score, avg(actual) / nullif(overall_rate, 0) AS lift,
       sum(sum(actual)) OVER (PARTITION BY model_id ORDER BY tenth) / nullif(all_churners, 0) AS captured_share
FROM placed GROUP BY model_id, tenth, overall_rate, all_churners"""

RELIABILITY_BANDS = f"""
WITH {_SCORED_CTE}
SELECT model_id, CAST(least(floor(score * 10), 9) AS INTEGER) AS band, count(*) AS row_count, avg(score) AS mean_score,
       avg(actual) AS churn_rate, avg((score - actual) ** 2) AS brier_score
FROM scored GROUP BY ALL"""

PAIRED_AUC_TESTS = f"""
WITH {_SCORED_CTE},
latest AS (
    SELECT * FROM scored WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY model_id, customer_id ORDER BY scored_at DESC, score DESC, actual DESC) = 1),
shared AS (
    SELECT a.model_id AS model_a, b.model_id AS model_b, customer_id, actual, a.score AS score_a, b.score AS score_b
    FROM latest a JOIN latest b USING (customer_id, actual) WHERE a.model_id < b.model_id),
placed AS (
    SELECT model_a, model_b, own.customer_id, own.actual,
           avg(0.5 + (own.actual - 0.5) * sign(own.score_a - other.score_a)) AS a,
           avg(0.5 + (own.actual - 0.5) * sign(own.score_b - other.score_b)) AS b
    FROM shared own JOIN shared other USING (model_a, model_b) WHERE own.actual <> other.actual GROUP BY ALL)
SELECT model_a, model_b, count(*) FILTER (actual = 1) AS positives, count(*) FILTER (actual = 0) AS negatives,
       avg(a) FILTER (actual = 1) AS auc_a, avg(b) FILTER (actual = 1) AS auc_b,
       sqrt(var_samp(a - b) FILTER (actual = 1) / positives + var_samp(a - b) FILTER (actual = 0) / negatives)
           AS std_error,
       abs(auc_a - auc_b) > 1.96 * std_error AS is_different
FROM placed GROUP BY model_a, model_b HAVING positives > 1 AND negatives > 1"""

_UNPIVOT_FEATURES = (
    f"UNPIVOT INCLUDE NULLS (stored FOR feature IN ({', '.join(COHORT_FEATURES)}))"
)

MONTHLY_DRIFT = f"""
WITH known AS (SELECT feature, stored AS x FROM labelled_cohort {_UNPIVOT_FEATURES}),
asked AS (
    SELECT feature, CAST(date_trunc('month', received_at) AS DATE) AS month_start, if(isnan(stored), NULL, stored) AS x
    FROM (SELECT DISTINCT ON (request_id) * FROM scoring_requests) {_UNPIVOT_FEATURES}),
ranges AS (SELECT feature, list(x ORDER BY x) AS xs, min(x) AS low, max(x) AS high FROM known GROUP BY ALL),
cuts AS (
    SELECT feature, xs[(k * len(xs) + 9) // 10] AS top FROM ranges, range(1, 10) AS tenths(k)
    UNION SELECT feature, CAST('infinity' AS DOUBLE) FROM ranges),
bins AS (
    SELECT *, lag(top, 1, '-infinity') OVER (PARTITION BY feature ORDER BY top) AS bottom,
           count(*) OVER (PARTITION BY feature) AS b
    FROM cuts),
expected AS (
    SELECT feature, top, (count(*) FILTER (x > bottom AND x <= top) + 0.5) / (count(x) + 0.5 * any_value(b)) AS p
    FROM known JOIN bins USING (feature) GROUP BY feature, top),
observed AS (
    SELECT feature, month_start, top,
           (count(*) FILTER (x > bottom AND x <= top) + 0.5) / (count(x) + 0.5 * any_value(b)) AS q
    FROM asked JOIN bins USING (feature) GROUP BY feature, month_start, top HAVING count(x) > 0),
indexes AS (
    SELECT feature, month_start, sum((q - p) * ln(q / p)) AS stability_index
    FROM observed JOIN expected USING (feature, top) GROUP BY ALL)
SELECT feature, month_start, count(*) AS request_count, count(*) - count(x) AS missing_count,
       count(*) FILTER (x < low OR x > high) AS out_of_range_count, any_value(stability_index) AS stability_index
FROM asked
JOIN (SELECT feature, low, high FROM ranges) USING (feature)
LEFT JOIN indexes USING (feature, month_start)
GROUP BY feature, month_start"""
