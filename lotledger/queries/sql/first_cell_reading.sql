SELECT reading_id,
       CASE WHEN visible_text <> '' THEN 'visible_text'
            WHEN inner_text <> '' THEN 'inner_text'
            ELSE 'text_content' END AS chosen_from,
       regexp_replace(
           CASE chosen_from WHEN 'visible_text' THEN visible_text
                            WHEN 'inner_text' THEN inner_text
                            ELSE text_content END,
           '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS cell_text
FROM cell_readings
