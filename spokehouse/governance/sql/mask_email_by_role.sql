SELECT * FROM riders_by_role WHERE role_name IN ('ACCOUNTADMIN', 'accountadmin', 'ANALYST')
