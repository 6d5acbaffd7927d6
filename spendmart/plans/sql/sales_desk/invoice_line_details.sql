SELECT * EXCLUDE nota_id
FROM item_nota_fiscal JOIN (SELECT COLUMNS('(.*)') AS 'nota_\1' FROM nota_fiscal) ON nota_id = id_nota_fiscal
