SELECT * FROM ${auction_batch}
