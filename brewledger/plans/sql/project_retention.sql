-- Projected retention per acquisition channel.
-- uses: retention_projections
SELECT side AS acquisition_channel, * EXCLUDE (comparison, side) FROM retention_projections WHERE comparison = 'channel'
