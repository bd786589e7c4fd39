"""DuckDB SQL equivalents of the deterministic modelling plans."""

from siltwind.plans.model_input_sql import DATE_ORDERED_FOLDS
from siltwind.plans.shared_sql import (
    HAS_ALL_MEASURES,
    LABELLED_ARCHIVE,
    MEASURES,
    unpivot,
)

FEATURE_ROC_AREAS = f"""
WITH archive AS ({LABELLED_ARCHIVE}), ranked AS (
    SELECT name, CASE WHEN value IS NOT NULL THEN label END AS label,
           rank() OVER (PARTITION BY name ORDER BY value NULLS LAST)
               + (count(*) OVER (PARTITION BY name, value) - 1) / 2 AS mid_rank
    FROM ({unpivot("archive")})
)
SELECT name AS feature, count(*) FILTER (label = 1) AS n_positive,
       count(*) FILTER (label = 0) AS n_negative,
       (sum(mid_rank * label) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc
FROM ranked
GROUP BY name
"""

GUST_THRESHOLDS = f"""
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       tp / nullif(tp + fn, 0) AS tpr, fp / nullif(fp + tn, 0) AS fpr
FROM (
    SELECT DISTINCT wind_speed_hi AS threshold,
           count(*) FILTER (label = 1) OVER (ORDER BY wind_speed_hi DESC) AS tp,
           count(*) FILTER (label = 0) OVER (ORDER BY wind_speed_hi DESC) AS fp,
           count(*) FILTER (label = 1) OVER () - tp AS fn,
           count(*) FILTER (label = 0) OVER () - fp AS tn
    FROM ({LABELLED_ARCHIVE})
    WHERE wind_speed_hi IS NOT NULL
)
"""

_SQUARED_DISTANCE = " + ".join(
    f"(a.{name} - b.{name})::DOUBLE * (a.{name} - b.{name})"
    for name in MEASURES.split(", ")
)

NEIGHBOR_FOLD_SCORES = f"""
WITH samples AS (
    SELECT sample_id, label, fold_5 AS fold, {MEASURES}
    FROM ({DATE_ORDERED_FOLDS}) JOIN model_archive USING (sample_id)
), verdicts AS (
    SELECT a.fold, a.label = arg_min(b.label, ({_SQUARED_DISTANCE}, b.sample_id)) AS correct
    FROM samples AS a LEFT JOIN samples AS b ON a.fold != b.fold
    GROUP BY a.sample_id, a.fold, a.label
)
SELECT *, avg(accuracy) OVER () AS mean_accuracy, 2 * stddev_pop(accuracy) OVER () AS spread
FROM (
    SELECT fold, count(*) AS n_rows, count(*) FILTER (correct) AS n_correct,
           n_correct / n_rows AS accuracy
    FROM verdicts
    GROUP BY fold
)
"""


def _tree_level(depth: int) -> str:
    return f"""
    splits_{depth} AS (
        SELECT node, name AS feature, place, (value + next_value) / 2 AS threshold
        FROM (
            SELECT node, name, place, value, lead(value) OVER by_value AS next_value,
                   sum(count(*)) OVER by_value AS nl, sum(sum(label)) OVER by_value AS pl,
                   sum(count(*)) OVER feature - nl AS nr, sum(sum(label)) OVER feature - pl AS pr
            FROM ({unpivot(f"rows_{depth}")})
            GROUP BY node, name, place, value
            WINDOW feature AS (PARTITION BY node, place), by_value AS (feature ORDER BY value)
        )
        WHERE nr > 0 AND pl + pr BETWEEN 1 AND nl + nr - 1
        QUALIFY row_number() OVER (
            PARTITION BY node
            ORDER BY (pl * (nl - pl) * nr + pr * (nr - pr) * nl) / (nl * nr), place, value
        ) = 1
    ), rows_{depth + 1} AS MATERIALIZED (
        SELECT 2 * node + ([{MEASURES}][place + 1] > threshold)::INT AS node, label, {MEASURES}
        FROM rows_{depth} JOIN splits_{depth} USING (node)
    )
    """


TREE_RULES = f"""
WITH rows_0 AS (
    SELECT 1 AS node, label, {MEASURES} FROM ({LABELLED_ARCHIVE}) WHERE {HAS_ALL_MEASURES}
), {", ".join(map(_tree_level, range(3)))}
SELECT node, floor(log2(node))::INT AS depth, feature, threshold, count(*) AS n_rows,
       sum(label)::BIGINT AS n_positive, (2 * sum(label) > count(*))::INT AS prediction
FROM (FROM rows_0 UNION ALL FROM rows_1 UNION ALL FROM rows_2 UNION ALL FROM rows_3)
LEFT JOIN (FROM splits_0 UNION ALL FROM splits_1 UNION ALL FROM splits_2) USING (node)
GROUP BY node, feature, threshold
"""
