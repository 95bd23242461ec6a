SELECT entity, id, upload_id, name, domain, advertiser_id, category, bid_price, frequency_cap, active,
       campaign_id, width, height, markup
FROM (FROM ${stored_records} UNION ALL BY NAME FROM ${uploaded_rows} WHERE is_inserted)
