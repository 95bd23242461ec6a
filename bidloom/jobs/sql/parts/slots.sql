-- The first ad slot of each request that has one.
SELECT record_id, id AS request_id, coalesce(usr.id, usr.buyeruid, 'anonymous') AS user_id,
       imp[1].id AS imp_id, ts_millis, imp[1].banner.w AS width, imp[1].banner.h AS height,
       coalesce(imp[1].bidfloor, 0) AS bidfloor, coalesce(imp[1].secure, 0) AS secure, imp[1].tagid AS tagid,
       site.id AS site_id, device, bcat, badv, enrich_ok, enrich_ok IS FALSE OR user_id = '' AS fail_open
FROM bid_requests
WHERE len(imp) > 0
