SELECT * FROM ${top_final_prices}
