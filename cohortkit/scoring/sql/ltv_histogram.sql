-- uses: value_scores
WITH scores AS (
    SELECT score FROM value_scores WHERE days_observation = 7 AND days_horizon = 90
), widths AS (
    SELECT min(score) AS low, max(score) - min(score) AS extent,
           unnest(['freedman', 'scott']) AS bin_rule,
           unnest([2 * (quantile_cont(score, 0.75) - quantile_cont(score, 0.25)),
                   3.5 * stddev_samp(score)]) / cbrt(count(*)) AS h
    FROM scores
), rules AS (
    SELECT *, if(extent = 0, 1, ceil(extent / (h + 0.001)))::BIGINT AS bins FROM widths
)
SELECT bin_rule,
       if(extent = 0, 0, least(floor((score - low) / extent * bins), bins - 1))::BIGINT AS bin_no,
       bins, low + bin_no * extent / bins AS lower_edge, count(*) AS devices
FROM scores, rules
GROUP BY bin_rule, bin_no, bins, low, extent
