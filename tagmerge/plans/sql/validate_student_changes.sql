-- Change-log rows a batch ignores, with the first reason that applies.
SELECT seq, student_id, op, reason FROM (
  SELECT seq, student_id, op,
         CASE WHEN student_id IS NULL THEN 'null_key'
              WHEN lower(op) IS NULL OR lower(op) NOT IN ('insert', 'update', 'delete_cells', 'delete_row') THEN 'bad_op'
              WHEN lower(op) <> 'delete_row'
                   AND NOT coalesce(len(column_names) > 0
                       AND len(list_filter(column_names, lambda x: x IS NULL OR x NOT IN ('student_name', 'student_city', 'student_fees', 'student_phone'))) = 0, false)
              THEN 'bad_columns' END AS reason
  FROM student_changes) t
WHERE reason IS NOT NULL
