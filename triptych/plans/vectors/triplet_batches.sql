SELECT vec_id AS anchor_id, split, number // 128 AS batch_id, (number % 128)::INTEGER AS slot FROM anchors
