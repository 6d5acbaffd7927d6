SELECT id, (place - 1)::INTEGER AS posicao, amount AS valor_item FROM items ANTI JOIN item_tags USING (id, place)
