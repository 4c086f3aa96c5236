"""Expected results for the model scoring queries, in DuckDB SQL."""

from ordermill.ml.features import FEATURES
from ordermill.queries.inputs_sql import GOLD, IS_SERVABLE

_IS_CURRENT_MODEL = "model_version = (SELECT max(model_version) FROM segment_models)"
_LABELS = "['High Value', 'Medium Value', 'Low Value']"

_Z_SCORES = ", ".join(
    f"""if(min({feature}) OVER () = max({feature}) OVER (), 0,
           ({feature} - avg({feature}) OVER ()) / stddev_pop({feature}) OVER ()) AS z_{feature}"""
    for feature in FEATURES
)
_SCALED_FEATURES = ", ".join(
    f"({feature} - feature_means[{index}]) / feature_scales[{index}]"
    for index, feature in enumerate(FEATURES, start=1)
)


def nearest_centroid_sql(relation: str, model_filter: str = _IS_CURRENT_MODEL) -> str:
    """Build a subquery that assigns each row to its nearest centroid in each selected model."""
    return f"""(
        SELECT *, list_position(distances, list_min(distances)) - 1 AS cluster_no
        FROM (SELECT *, list_transform(centres, lambda c: list_distance(point, c)) AS distances
              FROM (SELECT *, [{_SCALED_FEATURES}] AS point FROM {relation}, segment_models WHERE {model_filter})))"""


_TABLE_CTES = f"""
    features AS MATERIALIZED (SELECT *, {_Z_SCORES} FROM {GOLD} WHERE {IS_SERVABLE}),
    scored AS MATERIALIZED {nearest_centroid_sql("features", "true")},
    labels AS (
        SELECT model_version, cluster_no, {_LABELS}[row_number() OVER (
            PARTITION BY model_version ORDER BY avg(total_spent) DESC, cluster_no
        )] AS customer_cluster
        FROM scored GROUP BY model_version, cluster_no),
    labelled AS (FROM scored JOIN labels USING (model_version, cluster_no)),
    today AS (FROM labelled WHERE {_IS_CURRENT_MODEL})"""

STANDARD_SCORES = (
    f"SELECT customer_id, city, {_Z_SCORES} FROM {GOLD} WHERE {IS_SERVABLE}"
)

NEAREST_CENTROIDS = f"""
    WITH {_TABLE_CTES}
    SELECT customer_id, city, cluster_no, list_min(distances) AS distance FROM today"""

CLUSTER_PROFILES = f"""
    WITH {_TABLE_CTES}
    SELECT cluster_no, customer_cluster, count(*) AS customer_count,
           {", ".join(f"avg({feature}) AS mean_{feature}" for feature in FEATURES)}
    FROM today GROUP BY cluster_no, customer_cluster"""

CUSTOMER_SEGMENTS = f"""
    WITH {_TABLE_CTES}
    SELECT customer_id, city, total_orders, total_spent, avg_order_value, last_order_date,
           days_since_last_order, customer_segment, city_rank, overall_rank, customer_cluster
    FROM today"""

SQUARED_SILHOUETTES = f"""
    WITH {_TABLE_CTES},
    clusters AS (
        SELECT cluster_no AS other, count(*) AS size,
               sum(list_inner_product(point, point)) AS squares,
               [sum(point[1]), sum(point[2]), sum(point[3]), sum(point[4])] AS sums
        FROM today GROUP BY cluster_no),
    reaches AS (
        SELECT *, size * list_inner_product(point, point) - 2 * list_inner_product(point, sums)
                  + squares AS distance_sum
        FROM today, clusters),
    means AS (
        SELECT customer_id, city, cluster_no,
               min(distance_sum / nullif(size - 1, 0)) FILTER (other = cluster_no) AS a,
               min(distance_sum / size) FILTER (other <> cluster_no) AS b,
               first(other ORDER BY distance_sum / size, other)
                   FILTER (other <> cluster_no) AS neighbour_cluster_no
        FROM reaches GROUP BY customer_id, city, cluster_no)
    SELECT customer_id, city, cluster_no, neighbour_cluster_no,
           if(b IS NULL, NULL, coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette
    FROM means"""

BAND_AGREEMENT = f"""
    WITH {_TABLE_CTES}
    SELECT customer_segment, customer_cluster, count(customer_id) AS customer_count,
           customer_count / nullif(sum(count(customer_id)) OVER (PARTITION BY customer_segment), 0)
               AS share_of_band
    FROM (FROM unnest({_LABELS}) bands(customer_segment), unnest({_LABELS}) own(customer_cluster))
    LEFT JOIN today USING (customer_segment, customer_cluster)
    GROUP BY customer_segment, customer_cluster"""

_SQUARED_DISTANCE = " + ".join(
    f"(z_{f} - avg(z_{f}) OVER same_cluster) ** 2" for f in FEATURES
)

VERSION_COMPARISON = f"""
    WITH {_TABLE_CTES}
    SELECT model_version,
           count(*) FILTER (customer_cluster = 'High Value') AS high_value,
           count(*) FILTER (customer_cluster = 'Medium Value') AS medium_value,
           count(*) FILTER (customer_cluster = 'Low Value') AS low_value,
           sum(squares) AS within_ss,
           sum((customer_cluster <> earlier)::INT)::BIGINT AS relabelled
    FROM (
        SELECT *, {_SQUARED_DISTANCE} AS squares, lag(customer_cluster) OVER same_row AS earlier
        FROM labelled
        WINDOW same_cluster AS (PARTITION BY model_version, cluster_no),
               same_row AS (PARTITION BY customer_id, city ORDER BY model_version))
    GROUP BY model_version"""

FEATURE_DRIFT = (
    f"WITH features AS MATERIALIZED (FROM {GOLD} WHERE {IS_SERVABLE}) "
    + " UNION ALL ".join(
        f"""
    SELECT model_version, '{feature}' AS feature,
           avg({feature}) AS current_mean, stddev_pop({feature}) AS current_std,
           (current_mean - feature_means[{index}]) / feature_scales[{index}] AS mean_shift,
           current_std / feature_scales[{index}] AS scale_ratio,
           count(*) FILTER (abs({feature} - feature_means[{index}]) > 3 * feature_scales[{index}])
               AS outlier_rows
    FROM segment_models LEFT JOIN features ON true
    GROUP BY model_version, feature_means, feature_scales"""
        for index, feature in enumerate(FEATURES, start=1)
    )
)
