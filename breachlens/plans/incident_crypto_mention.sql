-- Descriptions mentioning one of twelve crypto words (plain substrings, any case).
SELECT incident_id, coalesce(regexp_matches(lower(description), 'crypto|bitcoin|blockchain|ethereum|defi|nft|wallet|token|web3|dex|binance|coinbase'), false) AS crypto FROM cyber_incidents
