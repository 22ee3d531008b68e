-- Quality check duplicate_customer_emails: one row with its issue count.
SELECT 'duplicate_customer_emails' AS check_name, CAST((SELECT count(*) FROM (SELECT email FROM (SELECT DISTINCT * FROM customers) WHERE email IS NOT NULL AND email <> '' GROUP BY email HAVING count(*) > 1)) AS BIGINT) AS issue_count,
       'Warning: email addresses shared by several customers' AS description
