SELECT file_name AS source_file, line_no AS row_pos,
       fields[list_position(header, 'plate_number')] AS plate_number,
       fields[list_position(header, 'starting_price')] AS starting_price,
       fields[list_position(header, 'min_increment')] AS min_increment,
       fields[list_position(header, 'current_offer')] AS current_offer,
       fields[list_position(header, 'time_to_go')] AS time_to_go,
       fields[list_position(header, 'offers_number')] AS offers_number
FROM ${parts/capture_lines}
WHERE line_no > 0
