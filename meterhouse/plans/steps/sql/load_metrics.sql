SELECT source_file, delivered_rows AS input_rows, valid_rows FROM deliveries WHERE revision = 0
