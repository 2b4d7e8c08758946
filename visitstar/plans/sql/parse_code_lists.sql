SELECT list_name, code, label, text_codes FROM code_lists
