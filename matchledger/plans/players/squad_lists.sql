SELECT * FROM squad_lines
