SELECT
    csi,
    count(DISTINCT sk_id) AS n_subscribers,
    n_subscribers / sum(n_subscribers) OVER () AS subscriber_share,
    count(subs_features.sk_id) AS n_snapshots,
    n_snapshots / nullif(sum(n_snapshots) OVER (), 0) AS snapshot_share
FROM subs_csi_train LEFT JOIN subs_features USING (sk_id)
GROUP BY csi
