-- Catalog products that no action row clicked.
SELECT product_id, product_name FROM products p
WHERE NOT EXISTS (SELECT 1 FROM visit_actions a WHERE a.click_product_id = p.product_id)
