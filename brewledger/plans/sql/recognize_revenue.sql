-- The schedule of recognised revenue.
-- uses: revenue_slices
SELECT subscription_id, revenue_month, slices, twelfths / 12000000 AS recognized_eur FROM revenue_slices
