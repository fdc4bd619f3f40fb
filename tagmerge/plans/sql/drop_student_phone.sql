-- The student table without student_phone.
SELECT student_id, student_name, student_city, student_fees FROM students
