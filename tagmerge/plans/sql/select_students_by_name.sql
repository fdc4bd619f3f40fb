-- Students named exactly 'Wei Zhang'.
SELECT * FROM students WHERE student_name = 'Wei Zhang'
