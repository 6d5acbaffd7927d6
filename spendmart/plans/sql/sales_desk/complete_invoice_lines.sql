SELECT * FROM item_nota_fiscal WHERE COLUMNS(* EXCLUDE valor_unitario) IS NOT NULL
