SELECT plate_number, coalesce(current_offer, starting_price) AS price FROM ${stream_latest_snapshot}
