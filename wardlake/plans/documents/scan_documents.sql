SELECT patient_id, age, gender, activities FROM patient_docs
