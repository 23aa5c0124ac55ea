-- Attack type when given, else the breach cause.
SELECT notice_id,
       CASE WHEN cyberattack_type IS NULL OR cyberattack_type = '' THEN data_breach_cause
            ELSE cyberattack_type END AS method_text
FROM state_notices
