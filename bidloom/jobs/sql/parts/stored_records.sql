-- The three inventory tables as one.
SELECT 'advertiser' AS entity, * FROM advertisers
UNION ALL BY NAME SELECT 'campaign' AS entity, * FROM campaigns
UNION ALL BY NAME SELECT 'creative' AS entity, * FROM creatives
