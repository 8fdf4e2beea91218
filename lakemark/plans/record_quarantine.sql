-- Records of complete paging runs that validation rejects, with the first failing field.
-- DuckDB dialect, over the recorded responses registered as the view api_pages.

WITH runs AS (
  SELECT run_id, CAST(MIN(fetched_at) AS DATE) AS snapshot_date FROM api_pages GROUP BY run_id),
usable AS (
  SELECT *, '$.' || substr(endpoint, 2) AS coll FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, skip ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM api_pages WHERE http_status = 200) WHERE rn = 1),
pages AS (
  SELECT run_id, skip, page_limit, endpoint, body, coll,
         CASE WHEN json_valid(body) AND json_type(body, coll) = 'ARRAY'
              THEN json_array_length(body, coll) END AS n,
         CASE WHEN json_valid(body) AND json_type(body, '$.total') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(body, '$.total') AS BIGINT) END AS total
  FROM usable),
complete AS (
  SELECT run_id FROM pages GROUP BY run_id
  HAVING BOOL_AND(n IS NOT NULL AND total IS NOT NULL AND page_limit > 0 AND skip >= 0
                  AND skip % page_limit = 0
                  AND (CASE WHEN total = 0 THEN skip = 0 ELSE skip < total END)
                  AND n = LEAST(page_limit, total - skip))
     AND MIN(total) = MAX(total) AND MIN(page_limit) = MAX(page_limit)
     AND COUNT(*) = CASE WHEN MIN(total) = 0 THEN 1 ELSE (MIN(total) + MIN(page_limit) - 1) // MIN(page_limit) END),
recs AS (
  SELECT p.run_id, p.endpoint, r.snapshot_date,
         unnest(CAST(json_extract(p.body, p.coll) AS JSON[])) AS rec
  FROM pages p JOIN complete USING (run_id) JOIN runs r USING (run_id)),
numbered AS (
  SELECT p.run_id, p.endpoint, r.snapshot_date, p.skip,
         unnest(CAST(json_extract(p.body, p.coll) AS JSON[])) AS rec,
         unnest(range(CAST(json_array_length(p.body, p.coll) AS BIGINT))) AS i
  FROM pages p JOIN complete USING (run_id) JOIN runs r USING (run_id)),
reasons AS (
  SELECT run_id, endpoint, snapshot_date, CAST(skip + i AS BIGINT) AS record_pos, CAST(rec AS VARCHAR) AS record,
         CASE endpoint
  WHEN '/products' THEN coalesce(CASE WHEN json_type(rec) <> 'OBJECT' THEN 'record: not an object' END, coalesce(CASE WHEN json_type(rec, '$.id') IS NULL THEN 'id' || ': missing' WHEN json_type(rec, '$.id') = 'NULL' THEN 'id' || ': null' WHEN NOT (json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT')) THEN 'id' || ': not an integer' END, CASE WHEN json_type(rec, '$.title') IS NULL THEN 'title' || ': missing' WHEN json_type(rec, '$.title') = 'NULL' THEN 'title' || ': null' WHEN NOT (json_type(rec, '$.title') = 'VARCHAR') THEN 'title' || ': not a string' END, CASE WHEN json_type(rec, '$.category') IS NULL THEN 'category' || ': missing' WHEN json_type(rec, '$.category') = 'NULL' THEN 'category' || ': null' WHEN NOT (json_type(rec, '$.category') = 'VARCHAR') THEN 'category' || ': not a string' END, CASE WHEN json_type(rec, '$.price') IS NULL THEN 'price' || ': missing' WHEN json_type(rec, '$.price') = 'NULL' THEN 'price' || ': null' WHEN NOT (json_type(rec, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'price' || ': not a number' END, CASE WHEN json_type(rec, '$.rating') IS NULL THEN 'rating' || ': missing' WHEN json_type(rec, '$.rating') = 'NULL' THEN 'rating' || ': null' WHEN NOT (json_type(rec, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'rating' || ': not a number' END, CASE WHEN json_type(rec, '$.stock') IS NULL THEN 'stock' || ': missing' WHEN json_type(rec, '$.stock') = 'NULL' THEN 'stock' || ': null' WHEN NOT (json_type(rec, '$.stock') IN ('BIGINT', 'UBIGINT')) THEN 'stock' || ': not an integer' END),
       CASE WHEN TRY_CAST(json_extract_string(rec, '$.price') AS DECIMAL(18,2)) IS NULL THEN 'price: out of range' END)
  WHEN '/users' THEN coalesce(CASE WHEN json_type(rec) <> 'OBJECT' THEN 'record: not an object' END, coalesce(CASE WHEN json_type(rec, '$.id') IS NULL THEN 'id' || ': missing' WHEN json_type(rec, '$.id') = 'NULL' THEN 'id' || ': null' WHEN NOT (json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT')) THEN 'id' || ': not an integer' END, CASE WHEN json_type(rec, '$.firstName') IS NULL THEN 'firstName' || ': missing' WHEN json_type(rec, '$.firstName') = 'NULL' THEN 'firstName' || ': null' WHEN NOT (json_type(rec, '$.firstName') = 'VARCHAR') THEN 'firstName' || ': not a string' END, CASE WHEN json_type(rec, '$.lastName') IS NULL THEN 'lastName' || ': missing' WHEN json_type(rec, '$.lastName') = 'NULL' THEN 'lastName' || ': null' WHEN NOT (json_type(rec, '$.lastName') = 'VARCHAR') THEN 'lastName' || ': not a string' END, CASE WHEN json_type(rec, '$.age') IS NULL THEN 'age' || ': missing' WHEN json_type(rec, '$.age') = 'NULL' THEN 'age' || ': null' WHEN NOT (json_type(rec, '$.age') IN ('BIGINT', 'UBIGINT')) THEN 'age' || ': not an integer' END, CASE WHEN json_type(rec, '$.gender') IS NULL THEN 'gender' || ': missing' WHEN json_type(rec, '$.gender') = 'NULL' THEN 'gender' || ': null' WHEN NOT (json_type(rec, '$.gender') = 'VARCHAR') THEN 'gender' || ': not a string' END, CASE WHEN json_type(rec, '$.address') IS NULL THEN 'address' || ': missing' WHEN json_type(rec, '$.address') = 'NULL' THEN 'address' || ': null' WHEN NOT (json_type(rec, '$.address') = 'OBJECT') THEN 'address' || ': not an object' END, CASE WHEN json_type(rec, '$.address.city') IS NULL THEN 'address.city' || ': missing' WHEN json_type(rec, '$.address.city') = 'NULL' THEN 'address.city' || ': null' WHEN NOT (json_type(rec, '$.address.city') = 'VARCHAR') THEN 'address.city' || ': not a string' END, CASE WHEN json_type(rec, '$.address.state') IS NULL THEN 'address.state' || ': missing' WHEN json_type(rec, '$.address.state') = 'NULL' THEN 'address.state' || ': null' WHEN NOT (json_type(rec, '$.address.state') = 'VARCHAR') THEN 'address.state' || ': not a string' END, CASE WHEN json_type(rec, '$.address.country') IS NULL THEN 'address.country' || ': missing' WHEN json_type(rec, '$.address.country') = 'NULL' THEN 'address.country' || ': null' WHEN NOT (json_type(rec, '$.address.country') = 'VARCHAR') THEN 'address.country' || ': not a string' END))
  WHEN '/carts' THEN coalesce(CASE WHEN json_type(rec) <> 'OBJECT' THEN 'record: not an object' END, coalesce(CASE WHEN json_type(rec, '$.id') IS NULL THEN 'id' || ': missing' WHEN json_type(rec, '$.id') = 'NULL' THEN 'id' || ': null' WHEN NOT (json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT')) THEN 'id' || ': not an integer' END, CASE WHEN json_type(rec, '$.userId') IS NULL THEN 'userId' || ': missing' WHEN json_type(rec, '$.userId') = 'NULL' THEN 'userId' || ': null' WHEN NOT (json_type(rec, '$.userId') IN ('BIGINT', 'UBIGINT')) THEN 'userId' || ': not an integer' END, CASE WHEN json_type(rec, '$.products') IS NULL THEN 'products' || ': missing' WHEN json_type(rec, '$.products') = 'NULL' THEN 'products' || ': null' WHEN NOT (json_type(rec, '$.products') = 'ARRAY') THEN 'products' || ': not an array' END), list_filter(list_transform(CAST(json_extract(rec, '$.products') AS JSON[]), lambda x, i: coalesce(CASE WHEN json_type(x) <> 'OBJECT' THEN 'products[' || CAST(i - 1 AS VARCHAR) || ']' || ': not an object' END, CASE WHEN json_type(x, '$.id') IS NULL THEN 'products[' || CAST(i - 1 AS VARCHAR) || ']' || '.id' || ': missing' WHEN json_type(x, '$.id') = 'NULL' THEN 'products[' || CAST(i - 1 AS VARCHAR) || ']' || '.id' || ': null' WHEN NOT (json_type(x, '$.id') IN ('BIGINT', 'UBIGINT')) THEN 'products[' || CAST(i - 1 AS VARCHAR) || ']' || '.id' || ': not an integer' END, CASE WHEN json_type(x, '$.quantity') IS NULL THEN 'products[' || CAST(i - 1 AS VARCHAR) || ']' || '.quantity' || ': missing' WHEN json_type(x, '$.quantity') = 'NULL' THEN 'products[' || CAST(i - 1 AS VARCHAR) || ']' || '.quantity' || ': null' WHEN NOT (json_type(x, '$.quantity') IN ('BIGINT', 'UBIGINT')) THEN 'products[' || CAST(i - 1 AS VARCHAR) || ']' || '.quantity' || ': not an integer' END, CASE WHEN json_type(x, '$.price') IS NULL THEN 'products[' || CAST(i - 1 AS VARCHAR) || ']' || '.price' || ': missing' WHEN json_type(x, '$.price') = 'NULL' THEN 'products[' || CAST(i - 1 AS VARCHAR) || ']' || '.price' || ': null' WHEN NOT (json_type(x, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'products[' || CAST(i - 1 AS VARCHAR) || ']' || '.price' || ': not a number' END, CASE WHEN json_type(x, '$.total') IS NULL THEN 'products[' || CAST(i - 1 AS VARCHAR) || ']' || '.total' || ': missing' WHEN json_type(x, '$.total') = 'NULL' THEN 'products[' || CAST(i - 1 AS VARCHAR) || ']' || '.total' || ': null' WHEN NOT (json_type(x, '$.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'products[' || CAST(i - 1 AS VARCHAR) || ']' || '.total' || ': not a number' END, CASE WHEN json_type(x, '$.discountedTotal') IS NULL THEN 'products[' || CAST(i - 1 AS VARCHAR) || ']' || '.discountedTotal' || ': missing' WHEN json_type(x, '$.discountedTotal') = 'NULL' THEN 'products[' || CAST(i - 1 AS VARCHAR) || ']' || '.discountedTotal' || ': null' WHEN NOT (json_type(x, '$.discountedTotal') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'products[' || CAST(i - 1 AS VARCHAR) || ']' || '.discountedTotal' || ': not a number' END)), lambda r: r IS NOT NULL)[1], list_filter(list_transform(CAST(json_extract(rec, '$.products') AS JSON[]), lambda x, i: coalesce(CASE WHEN TRY_CAST(json_extract_string(x, '$.price') AS DECIMAL(18,2)) IS NULL THEN 'products[' || CAST(i - 1 AS VARCHAR) || ']' || '.price: out of range' END , CASE WHEN TRY_CAST(json_extract_string(x, '$.total') AS DECIMAL(18,2)) IS NULL THEN 'products[' || CAST(i - 1 AS VARCHAR) || ']' || '.total: out of range' END , CASE WHEN TRY_CAST(json_extract_string(x, '$.discountedTotal') AS DECIMAL(18,2)) IS NULL THEN 'products[' || CAST(i - 1 AS VARCHAR) || ']' || '.discountedTotal: out of range' END)), lambda r: r IS NOT NULL)[1])
  ELSE 'endpoint: unknown' END AS reason
  FROM numbered)
SELECT * FROM reasons WHERE reason IS NOT NULL
