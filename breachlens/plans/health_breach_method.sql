-- Method category of each health notice from its breach type, first substring rule wins.
SELECT notice_id,
       CASE WHEN contains(lower(type_of_breach), 'theft') THEN 'lost_device'
            WHEN contains(lower(type_of_breach), 'loss') THEN 'lost_device'
            WHEN contains(lower(type_of_breach), 'hacking') THEN 'hacking'
            WHEN contains(lower(type_of_breach), 'it incident') THEN 'hacking'
            WHEN contains(lower(type_of_breach), 'unauthorized access') THEN 'unauthorized_access'
            WHEN contains(lower(type_of_breach), 'improper disposal') THEN 'poor_security'
            WHEN contains(lower(type_of_breach), 'other') THEN 'other'
            ELSE 'other' END AS method_category
FROM health_notices
