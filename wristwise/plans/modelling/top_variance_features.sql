WITH rivalled AS (
    SELECT *, list({'name': feature, 'variance': feature_variance}) OVER (PARTITION BY wearer_id, data_type) AS rivals
    FROM {{feature_spread}}
    WHERE extent > 1e-9
)
SELECT * FROM (
    SELECT wearer_id, data_type, 1 + len([
        r FOR r IN rivals
        IF if(abs(r.variance / feature_variance - 1) <= 1e-9, r.name < feature, r.variance > feature_variance)
    ])::INT AS feature_rank, feature, feature_variance, feature_mean
    FROM rivalled
)
WHERE feature_rank <= 5
