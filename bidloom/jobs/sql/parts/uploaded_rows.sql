-- The data lines of uploaded files, typed, with the status of their file and whether a load stores them.
WITH content AS (
    SELECT upload_id, file_name, line_no, string_split(line_text, ',') AS cells,
           first(line_no) OVER file AS header_line, list_reverse(first(cells) OVER file) AS names
    FROM inventory_lines
    WHERE file_name IN ('advertisers.csv', 'campaigns.csv', 'creatives.csv') AND regexp_matches(line_text, '[^\s\pZ]')
    WINDOW file AS (PARTITION BY upload_id, file_name ORDER BY line_no)
), named AS (
    SELECT *, CASE file_name
                  WHEN 'advertisers.csv' THEN ['id', 'name', 'domain']
                  WHEN 'campaigns.csv' THEN ['id', 'advertiser_id', 'category', 'bid_price', 'frequency_cap', 'active']
                  ELSE ['id', 'campaign_id', 'width', 'height', 'markup'] END AS needed,
           map(needed, [list_reverse(cells)[list_position(names, name)] FOR name IN needed]) AS cell
    FROM content WHERE line_no > header_line
), typed AS (
    SELECT upload_id, file_name, line_no, header_line, file_name[:-6] AS entity, cell['id'] AS id,
           cell['name'] AS name, cell['domain'] AS domain, cell['advertiser_id'] AS advertiser_id,
           cell['category'] AS category, lower(cell['active']) = 'true' AS active,
           cell['campaign_id'] AS campaign_id, cell['markup'] AS markup,
           try_cast(regexp_extract(cell['bid_price'], '^[-+.0-9eE]+$') AS DECIMAL(10, 4)) AS bid_price,
           try_cast(regexp_extract(cell['frequency_cap'], '^[-+]?[0-9]+$') AS INT) AS frequency_cap,
           try_cast(regexp_extract(cell['width'], '^[-+]?[0-9]+$') AS INT) AS width,
           try_cast(regexp_extract(cell['height'], '^[-+]?[0-9]+$') AS INT) AS height,
           CASE WHEN len(cells) <> len(names) THEN 1
                WHEN NOT list_has_all(names, needed) THEN 2
                WHEN entity = 'campaign' AND (bid_price IS NULL OR frequency_cap IS NULL) THEN 3
                WHEN entity = 'creative' AND (width IS NULL OR height IS NULL) THEN 3 END AS own_fault
    FROM named
), advertiser_rows AS (
    SELECT *, own_fault AS fault, min(fault) OVER (PARTITION BY upload_id) AS file_fault
    FROM typed WHERE entity = 'advertiser'
), campaign_rows AS (
    SELECT *, coalesce(own_fault, if(has_parent, NULL, 4)) AS fault, min(fault) OVER (PARTITION BY upload_id) AS file_fault
    FROM (SELECT *, advertiser_id IN (SELECT id FROM advertisers UNION SELECT id FROM advertiser_rows WHERE file_fault IS NULL)
              AS has_parent FROM typed WHERE entity = 'campaign')
), creative_rows AS (
    SELECT *, coalesce(own_fault, if(has_parent, NULL, 4)) AS fault, min(fault) OVER (PARTITION BY upload_id) AS file_fault
    FROM (SELECT *, campaign_id IN (SELECT id FROM campaigns UNION SELECT id FROM campaign_rows WHERE file_fault IS NULL)
              AS has_parent FROM typed WHERE entity = 'creative')
)
SELECT r.*, coalesce(['cell_count', 'missing_column', 'bad_number', 'orphan'][file_fault], 'ok') AS status,
       file_fault IS NULL AND s.id IS NULL
           AND row_number() OVER (PARTITION BY r.entity, r.id, file_fault ORDER BY upload_id, line_no) = 1 AS is_inserted
FROM (FROM advertiser_rows UNION ALL BY NAME FROM campaign_rows UNION ALL BY NAME FROM creative_rows) r
LEFT JOIN ${stored_records} s ON s.entity = r.entity AND s.id = r.id
