SELECT visa_type_id, visa_type FROM visa
