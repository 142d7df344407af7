SELECT fare, margin, floor(margin)::BIGINT AS margin_r, tip_pct
FROM {{causal/rd_margin_means}}
WHERE margin >= -9 AND margin < 10
