SELECT columns(lambda name: name NOT LIKE 'total%'), columns('^total')::DOUBLE FROM exact_product_totals
