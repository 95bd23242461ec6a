"""Load advertisers, campaigns and creatives and prepare them for auctions."""
