-- First decisive attack keyword in subtype, motive and description.
WITH t AS (
  SELECT incident_id, lower(coalesce(event_subtype, '') || ' ' || coalesce(motive, '') || ' ' ||
                            coalesce(description, '')) AS t
  FROM cyber_incidents
)
SELECT incident_id,
       CASE WHEN contains(t, 'ransomware') THEN 'malware'
            WHEN contains(t, 'phish') THEN 'phishing'
            WHEN contains(t, 'supply chain') THEN 'supply_chain'
            WHEN contains(t, 'insider') THEN 'insider'
            WHEN contains(t, 'ddos') THEN 'ddos'
            WHEN contains(t, 'smart contract') THEN 'smart_contract_exploit'
            WHEN contains(t, 'flash loan') THEN 'smart_contract_exploit'
            WHEN contains(t, 'rug pull') THEN 'smart_contract_exploit' END AS override
FROM t
