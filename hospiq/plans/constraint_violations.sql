-- Violations of the source schema's NOT NULL, primary key, UNIQUE and foreign-key rules, per table and rule.
SELECT 'room_types' AS table_name, 'not_null' AS rule, 'base_rate' AS column_name, count(*) FILTER (WHERE base_rate IS NULL) AS violations FROM room_types
UNION ALL
SELECT 'room_types' AS table_name, 'not_null' AS rule, 'capacity' AS column_name, count(*) FILTER (WHERE capacity IS NULL) AS violations FROM room_types
UNION ALL
SELECT 'room_types' AS table_name, 'not_null' AS rule, 'code' AS column_name, count(*) FILTER (WHERE code IS NULL) AS violations FROM room_types
UNION ALL
SELECT 'room_types' AS table_name, 'not_null' AS rule, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM room_types
UNION ALL
SELECT 'room_types' AS table_name, 'not_null' AS rule, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS violations FROM room_types
UNION ALL
SELECT 'room_types', 'primary_key', 'id', count(id) - count(DISTINCT id) FROM room_types
UNION ALL
SELECT 'room_types', 'unique', 'code', count(code) - count(DISTINCT code) FROM room_types
UNION ALL
SELECT 'rooms' AS table_name, 'not_null' AS rule, 'floor' AS column_name, count(*) FILTER (WHERE floor IS NULL) AS violations FROM rooms
UNION ALL
SELECT 'rooms' AS table_name, 'not_null' AS rule, 'hotel_code' AS column_name, count(*) FILTER (WHERE hotel_code IS NULL) AS violations FROM rooms
UNION ALL
SELECT 'rooms' AS table_name, 'not_null' AS rule, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM rooms
UNION ALL
SELECT 'rooms' AS table_name, 'not_null' AS rule, 'room_number' AS column_name, count(*) FILTER (WHERE room_number IS NULL) AS violations FROM rooms
UNION ALL
SELECT 'rooms', 'primary_key', 'id', count(id) - count(DISTINCT id) FROM rooms
UNION ALL
SELECT 'rooms', 'unique', 'room_number', count(room_number) - count(DISTINCT room_number) FROM rooms
UNION ALL
SELECT 'rooms', 'foreign_key', 'room_type_id', count(*) FROM rooms WHERE room_type_id IS NOT NULL AND room_type_id NOT IN (SELECT id FROM room_types WHERE id IS NOT NULL)
UNION ALL
SELECT 'guests' AS table_name, 'not_null' AS rule, 'country_code' AS column_name, count(*) FILTER (WHERE country_code IS NULL) AS violations FROM guests
UNION ALL
SELECT 'guests' AS table_name, 'not_null' AS rule, 'first_name' AS column_name, count(*) FILTER (WHERE first_name IS NULL) AS violations FROM guests
UNION ALL
SELECT 'guests' AS table_name, 'not_null' AS rule, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM guests
UNION ALL
SELECT 'guests' AS table_name, 'not_null' AS rule, 'last_name' AS column_name, count(*) FILTER (WHERE last_name IS NULL) AS violations FROM guests
UNION ALL
SELECT 'guests', 'primary_key', 'id', count(id) - count(DISTINCT id) FROM guests
UNION ALL
SELECT 'guests', 'unique', 'email', count(email) - count(DISTINCT email) FROM guests
UNION ALL
SELECT 'reservations' AS table_name, 'not_null' AS rule, 'adults' AS column_name, count(*) FILTER (WHERE adults IS NULL) AS violations FROM reservations
UNION ALL
SELECT 'reservations' AS table_name, 'not_null' AS rule, 'channel' AS column_name, count(*) FILTER (WHERE channel IS NULL) AS violations FROM reservations
UNION ALL
SELECT 'reservations' AS table_name, 'not_null' AS rule, 'checkin_date' AS column_name, count(*) FILTER (WHERE checkin_date IS NULL) AS violations FROM reservations
UNION ALL
SELECT 'reservations' AS table_name, 'not_null' AS rule, 'checkout_date' AS column_name, count(*) FILTER (WHERE checkout_date IS NULL) AS violations FROM reservations
UNION ALL
SELECT 'reservations' AS table_name, 'not_null' AS rule, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM reservations
UNION ALL
SELECT 'reservations' AS table_name, 'not_null' AS rule, 'rate_per_night' AS column_name, count(*) FILTER (WHERE rate_per_night IS NULL) AS violations FROM reservations
UNION ALL
SELECT 'reservations' AS table_name, 'not_null' AS rule, 'reservation_code' AS column_name, count(*) FILTER (WHERE reservation_code IS NULL) AS violations FROM reservations
UNION ALL
SELECT 'reservations' AS table_name, 'not_null' AS rule, 'total_amount' AS column_name, count(*) FILTER (WHERE total_amount IS NULL) AS violations FROM reservations
UNION ALL
SELECT 'reservations', 'primary_key', 'id', count(id) - count(DISTINCT id) FROM reservations
UNION ALL
SELECT 'reservations', 'unique', 'reservation_code', count(reservation_code) - count(DISTINCT reservation_code) FROM reservations
UNION ALL
SELECT 'reservations', 'foreign_key', 'guest_id', count(*) FROM reservations WHERE guest_id IS NOT NULL AND guest_id NOT IN (SELECT id FROM guests WHERE id IS NOT NULL)
UNION ALL
SELECT 'reservations', 'foreign_key', 'room_id', count(*) FROM reservations WHERE room_id IS NOT NULL AND room_id NOT IN (SELECT id FROM rooms WHERE id IS NOT NULL)
UNION ALL
SELECT 'menu_items' AS table_name, 'not_null' AS rule, 'cost_price' AS column_name, count(*) FILTER (WHERE cost_price IS NULL) AS violations FROM menu_items
UNION ALL
SELECT 'menu_items' AS table_name, 'not_null' AS rule, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM menu_items
UNION ALL
SELECT 'menu_items' AS table_name, 'not_null' AS rule, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS violations FROM menu_items
UNION ALL
SELECT 'menu_items' AS table_name, 'not_null' AS rule, 'sale_price' AS column_name, count(*) FILTER (WHERE sale_price IS NULL) AS violations FROM menu_items
UNION ALL
SELECT 'menu_items' AS table_name, 'not_null' AS rule, 'service_type' AS column_name, count(*) FILTER (WHERE service_type IS NULL) AS violations FROM menu_items
UNION ALL
SELECT 'menu_items', 'primary_key', 'id', count(id) - count(DISTINCT id) FROM menu_items
UNION ALL
SELECT 'sales_tickets' AS table_name, 'not_null' AS rule, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM sales_tickets
UNION ALL
SELECT 'sales_tickets' AS table_name, 'not_null' AS rule, 'sale_datetime' AS column_name, count(*) FILTER (WHERE sale_datetime IS NULL) AS violations FROM sales_tickets
UNION ALL
SELECT 'sales_tickets' AS table_name, 'not_null' AS rule, 'service_type' AS column_name, count(*) FILTER (WHERE service_type IS NULL) AS violations FROM sales_tickets
UNION ALL
SELECT 'sales_tickets' AS table_name, 'not_null' AS rule, 'subtotal' AS column_name, count(*) FILTER (WHERE subtotal IS NULL) AS violations FROM sales_tickets
UNION ALL
SELECT 'sales_tickets' AS table_name, 'not_null' AS rule, 'tax_amount' AS column_name, count(*) FILTER (WHERE tax_amount IS NULL) AS violations FROM sales_tickets
UNION ALL
SELECT 'sales_tickets' AS table_name, 'not_null' AS rule, 'ticket_number' AS column_name, count(*) FILTER (WHERE ticket_number IS NULL) AS violations FROM sales_tickets
UNION ALL
SELECT 'sales_tickets' AS table_name, 'not_null' AS rule, 'total_amount' AS column_name, count(*) FILTER (WHERE total_amount IS NULL) AS violations FROM sales_tickets
UNION ALL
SELECT 'sales_tickets', 'primary_key', 'id', count(id) - count(DISTINCT id) FROM sales_tickets
UNION ALL
SELECT 'sales_tickets', 'unique', 'ticket_number', count(ticket_number) - count(DISTINCT ticket_number) FROM sales_tickets
UNION ALL
SELECT 'sales_tickets', 'foreign_key', 'guest_id', count(*) FROM sales_tickets WHERE guest_id IS NOT NULL AND guest_id NOT IN (SELECT id FROM guests WHERE id IS NOT NULL)
UNION ALL
SELECT 'ticket_lines' AS table_name, 'not_null' AS rule, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM ticket_lines
UNION ALL
SELECT 'ticket_lines' AS table_name, 'not_null' AS rule, 'quantity' AS column_name, count(*) FILTER (WHERE quantity IS NULL) AS violations FROM ticket_lines
UNION ALL
SELECT 'ticket_lines' AS table_name, 'not_null' AS rule, 'total_price' AS column_name, count(*) FILTER (WHERE total_price IS NULL) AS violations FROM ticket_lines
UNION ALL
SELECT 'ticket_lines' AS table_name, 'not_null' AS rule, 'unit_price' AS column_name, count(*) FILTER (WHERE unit_price IS NULL) AS violations FROM ticket_lines
UNION ALL
SELECT 'ticket_lines', 'primary_key', 'id', count(id) - count(DISTINCT id) FROM ticket_lines
UNION ALL
SELECT 'ticket_lines', 'foreign_key', 'ticket_id', count(*) FROM ticket_lines WHERE ticket_id IS NOT NULL AND ticket_id NOT IN (SELECT id FROM sales_tickets WHERE id IS NOT NULL)
UNION ALL
SELECT 'ticket_lines', 'foreign_key', 'menu_item_id', count(*) FROM ticket_lines WHERE menu_item_id IS NOT NULL AND menu_item_id NOT IN (SELECT id FROM menu_items WHERE id IS NOT NULL)
UNION ALL
SELECT 'projects' AS table_name, 'not_null' AS rule, 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS violations FROM projects
UNION ALL
SELECT 'projects' AS table_name, 'not_null' AS rule, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM projects
UNION ALL
SELECT 'projects' AS table_name, 'not_null' AS rule, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS violations FROM projects
UNION ALL
SELECT 'projects' AS table_name, 'not_null' AS rule, 'project_type' AS column_name, count(*) FILTER (WHERE project_type IS NULL) AS violations FROM projects
UNION ALL
SELECT 'projects' AS table_name, 'not_null' AS rule, 'total_units' AS column_name, count(*) FILTER (WHERE total_units IS NULL) AS violations FROM projects
UNION ALL
SELECT 'projects', 'primary_key', 'id', count(id) - count(DISTINCT id) FROM projects
UNION ALL
SELECT 'units' AS table_name, 'not_null' AS rule, 'area_sqm' AS column_name, count(*) FILTER (WHERE area_sqm IS NULL) AS violations FROM units
UNION ALL
SELECT 'units' AS table_name, 'not_null' AS rule, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM units
UNION ALL
SELECT 'units' AS table_name, 'not_null' AS rule, 'list_price' AS column_name, count(*) FILTER (WHERE list_price IS NULL) AS violations FROM units
UNION ALL
SELECT 'units' AS table_name, 'not_null' AS rule, 'unit_code' AS column_name, count(*) FILTER (WHERE unit_code IS NULL) AS violations FROM units
UNION ALL
SELECT 'units' AS table_name, 'not_null' AS rule, 'unit_type' AS column_name, count(*) FILTER (WHERE unit_type IS NULL) AS violations FROM units
UNION ALL
SELECT 'units', 'primary_key', 'id', count(id) - count(DISTINCT id) FROM units
UNION ALL
SELECT 'units', 'foreign_key', 'project_id', count(*) FROM units WHERE project_id IS NOT NULL AND project_id NOT IN (SELECT id FROM projects WHERE id IS NOT NULL)
UNION ALL
SELECT 'leads' AS table_name, 'not_null' AS rule, 'first_name' AS column_name, count(*) FILTER (WHERE first_name IS NULL) AS violations FROM leads
UNION ALL
SELECT 'leads' AS table_name, 'not_null' AS rule, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM leads
UNION ALL
SELECT 'leads' AS table_name, 'not_null' AS rule, 'last_name' AS column_name, count(*) FILTER (WHERE last_name IS NULL) AS violations FROM leads
UNION ALL
SELECT 'leads' AS table_name, 'not_null' AS rule, 'source_channel' AS column_name, count(*) FILTER (WHERE source_channel IS NULL) AS violations FROM leads
UNION ALL
SELECT 'leads', 'primary_key', 'id', count(id) - count(DISTINCT id) FROM leads
UNION ALL
SELECT 'leads', 'foreign_key', 'project_id', count(*) FROM leads WHERE project_id IS NOT NULL AND project_id NOT IN (SELECT id FROM projects WHERE id IS NOT NULL)
UNION ALL
SELECT 'interactions' AS table_name, 'not_null' AS rule, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM interactions
UNION ALL
SELECT 'interactions' AS table_name, 'not_null' AS rule, 'interaction_date' AS column_name, count(*) FILTER (WHERE interaction_date IS NULL) AS violations FROM interactions
UNION ALL
SELECT 'interactions' AS table_name, 'not_null' AS rule, 'interaction_type' AS column_name, count(*) FILTER (WHERE interaction_type IS NULL) AS violations FROM interactions
UNION ALL
SELECT 'interactions', 'primary_key', 'id', count(id) - count(DISTINCT id) FROM interactions
UNION ALL
SELECT 'interactions', 'foreign_key', 'lead_id', count(*) FROM interactions WHERE lead_id IS NOT NULL AND lead_id NOT IN (SELECT id FROM leads WHERE id IS NOT NULL)
UNION ALL
SELECT 'chat_messages' AS table_name, 'not_null' AS rule, 'message' AS column_name, count(*) FILTER (WHERE message IS NULL) AS violations FROM chat_messages
UNION ALL
SELECT 'chat_messages' AS table_name, 'not_null' AS rule, 'message_id' AS column_name, count(*) FILTER (WHERE message_id IS NULL) AS violations FROM chat_messages
UNION ALL
SELECT 'chat_messages' AS table_name, 'not_null' AS rule, 'sent_at' AS column_name, count(*) FILTER (WHERE sent_at IS NULL) AS violations FROM chat_messages
UNION ALL
SELECT 'chat_messages', 'primary_key', 'message_id', count(message_id) - count(DISTINCT message_id) FROM chat_messages
