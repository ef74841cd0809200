-- uses: nest_rooms
SELECT * FROM nest_rooms
