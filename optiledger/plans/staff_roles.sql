-- Administrator and prescriber flags from the free-text position.
SELECT staff_id, position,
       COALESCE(upper(position) IN ('MANAGER', 'ADMIN'), FALSE) AS is_admin,
       COALESCE(upper(position) IN ('MANAGER', 'ADMIN')
                OR contains(lower(position), 'optician')
                OR contains(lower(position), 'optometrist')
                OR contains(lower(position), 'göz'), FALSE) AS may_prescribe
FROM staff
