SELECT * FROM riders_by_role WHERE role_name IN ('ACCOUNTADMIN', 'Velmora', 'VELMORA', 'Brühlmere') AND city = role_name
