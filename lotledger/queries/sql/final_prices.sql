SELECT plate_number, max(current_offer) AS final_price FROM listing_history GROUP BY ALL
