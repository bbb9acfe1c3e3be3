-- Every version of every file, all of its lines.
SELECT path, mtime, line_no, value FROM text_lines
