SELECT p_partkey,
       unnest([p_name, p_brand, p_type, p_size::VARCHAR]) AS value,
       unnest(['p_name', 'p_brand', 'p_type', 'p_size']) AS variable
FROM part
