SELECT * FROM delivery_lines
