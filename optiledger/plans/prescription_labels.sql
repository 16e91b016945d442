-- Picker, per-eye and compact labels of every prescription.
WITH f AS (
    SELECT *,
        CASE WHEN right_sph >= 0 THEN '+' ELSE '' END || CAST(right_sph AS VARCHAR) AS rs,
        CASE WHEN right_cyl >= 0 THEN '+' ELSE '' END || CAST(right_cyl AS VARCHAR) AS rc,
        CASE WHEN left_sph >= 0 THEN '+' ELSE '' END || CAST(left_sph AS VARCHAR) AS ls,
        CASE WHEN left_cyl >= 0 THEN '+' ELSE '' END || CAST(left_cyl AS VARCHAR) AS lc
    FROM prescription
)
SELECT prescription_id,
       strftime(date_of_prescription, '%d.%m.%Y') || ' - '
           || CASE WHEN doctor_name IS NULL OR doctor_name = '' THEN 'Internal' ELSE doctor_name END
           || ' (R: ' || COALESCE(rs, 'N/A') || ')' AS feed_label,
       CASE WHEN right_sph IS NULL THEN 'Not specified'
            ELSE 'SPH: ' || rs || ' | CYL: ' || COALESCE(rc, '') || ' | AX: '
                 || COALESCE(CAST(right_ax AS VARCHAR), '') || '°' END AS right_eye_label,
       CASE WHEN left_sph IS NULL THEN 'Not specified'
            ELSE 'SPH: ' || ls || ' | CYL: ' || COALESCE(lc, '') || ' | AX: '
                 || COALESCE(CAST(left_ax AS VARCHAR), '') || '°' END AS left_eye_label,
       CASE WHEN right_sph IS NULL THEN '-'
            ELSE rs || ' / ' || COALESCE(rc, '0') || ' × ' || CAST(COALESCE(right_ax, 0) AS VARCHAR)
                 || '°' END AS right_compact,
       CASE WHEN left_sph IS NULL THEN '-'
            ELSE ls || ' / ' || COALESCE(lc, '0') || ' × ' || CAST(COALESCE(left_ax, 0) AS VARCHAR)
                 || '°' END AS left_compact
FROM f
