SELECT vec_id, label, labels AS predicted_labels FROM predictions
