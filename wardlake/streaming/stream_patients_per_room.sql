-- uses: patients_per_room
SELECT * FROM patients_per_room
