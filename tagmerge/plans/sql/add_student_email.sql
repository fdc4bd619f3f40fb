-- The student table with an empty text column student_email.
SELECT *, CAST(NULL AS VARCHAR) AS student_email FROM students
