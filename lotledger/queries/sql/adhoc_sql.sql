SELECT plate_number, final_price FROM ${top_final_prices}
