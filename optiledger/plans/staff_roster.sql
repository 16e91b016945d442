-- Staff with calendar-year age and experience as of 2025-01-01.
SELECT staff_id, first_name, last_name, email, salary, position, date_of_birth,
       CAST(2025 - year(date_of_birth) AS INTEGER) AS age, phone_number, job_start_date,
       CAST(2025 - year(job_start_date) AS INTEGER) AS years_of_experience, has_credentials
FROM staff ORDER BY last_name, first_name, staff_id
